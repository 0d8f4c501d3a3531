-- uses: expected_batches
SELECT * FROM expected_batches ANTI JOIN staged_files USING (file_path)
