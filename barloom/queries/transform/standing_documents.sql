-- uses: standing_files
SELECT * FROM standing_files WHERE zone = 'raw'
