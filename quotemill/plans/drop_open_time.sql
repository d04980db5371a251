-- uses: rename_columns
SELECT * EXCLUDE (open_time) FROM rename_columns
