-- The readings of the key-value store's export, with their numbers.
-- uses: decode_cells
SELECT *, CASE WHEN regexp_full_match(val, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               THEN TRY_CAST(trim(val) AS DECIMAL(24, 6)) END AS value
FROM decode_cells
