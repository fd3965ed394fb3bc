-- uses: unseen_hits
SELECT * FROM unseen_hits WHERE position <= 3
