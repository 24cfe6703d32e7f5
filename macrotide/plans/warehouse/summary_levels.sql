SELECT * FROM (VALUES (0, 0, 'Detail'), (0, 1, 'Sector Subtotal'), (1, 1, 'Grand Total'))
    AS levels(is_sector_subtotal, is_year_subtotal, row_type)
