-- uses: resolved
SELECT tag_key, category, first_seq FROM resolved
