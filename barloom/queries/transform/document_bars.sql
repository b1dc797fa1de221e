-- uses: standing_documents as flatten_input, flat_bars
SELECT * FROM flat_bars
