WITH content AS (
  SELECT upload_id, min(username) AS username, min(file_name) AS file_name,
         list((row_no, c0, c1, c2, c3, c4, c5, c6) ORDER BY row_no) AS cells
  FROM stmt_cells
  GROUP BY upload_id
), grouped AS (
  SELECT *, min(upload_id) OVER (PARTITION BY username, cells) AS first_upload_id,
         count(*) OVER (PARTITION BY username, cells) AS copies
  FROM content
)
SELECT upload_id, username, file_name, first_upload_id, copies FROM grouped WHERE copies >= 2
