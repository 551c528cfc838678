-- uses: pieces
SELECT line_id, piece_no, username, year, month, date, amount, tag, category FROM pieces
