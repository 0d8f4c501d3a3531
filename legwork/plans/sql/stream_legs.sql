-- uses: detect_legs
SELECT * FROM detect_legs
