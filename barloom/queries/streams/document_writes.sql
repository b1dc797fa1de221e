-- uses: located_writes
SELECT * FROM located_writes WHERE zone = 'raw'
