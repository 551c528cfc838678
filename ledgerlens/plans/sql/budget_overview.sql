-- uses: overview
SELECT * FROM overview
