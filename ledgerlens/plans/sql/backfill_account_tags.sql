-- uses: backfilled
SELECT line_id, username, tags, backfilled FROM backfilled
