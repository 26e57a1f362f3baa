-- uses: labelled
SELECT * FROM labelled WHERE month IS NOT NULL AND middle_category IS NOT NULL
