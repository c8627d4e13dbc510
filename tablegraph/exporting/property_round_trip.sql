-- The scalar columns of the exhibits, unchanged.
SELECT exhibit_id, note, quantity, weight_kg, scan_bytes, est_value, sealed, shelf, room, fee,
       seized_on, logged_at
FROM exhibits
