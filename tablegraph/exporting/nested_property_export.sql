-- The nested and binary columns of the exhibits as JSON and Base64 text.
SELECT exhibit_id, to_json(tags)::VARCHAR AS tags,
       CASE WHEN packaging IS NOT NULL THEN '{' || concat_ws(',',
           '"length_mm":' || packaging.length_mm,
           '"width_mm":' || packaging.width_mm,
           '"shape":' || to_json(packaging.shape)::VARCHAR) || '}' END AS packaging,
       to_base64(seal_code) AS seal_code
FROM exhibits
