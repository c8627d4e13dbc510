-- The header line and number of records of each table of the crime graph.
WITH reports AS (
    SELECT *, sha256(concat_ws(',', block, latitude, longitude)) AS location_id FROM crime_reports
)
SELECT 'node_Case' AS folder,
       'unique_key:ID(Case),case_number:String,date:string,description:String,year:Long' AS header,
       count(DISTINCT unique_key) AS n_rows
FROM reports
UNION ALL
SELECT 'node_Location',
       'location_id:ID(Location),block:String,latitude:Double,longitude:Double,'
           || 'beat:Long,district:Long,ward:Long',
       count(DISTINCT location_id)
FROM reports
UNION ALL
SELECT 'node_CaseType', 'primary_type:ID(CaseType)', count(DISTINCT primary_type) FROM reports
UNION ALL
SELECT 'rel_Case_AT_Location', ':START_ID(Case),:END_ID(Location)', count(unique_key) FROM reports
UNION ALL
SELECT 'rel_Case_TYPE_CaseType', ':START_ID(Case),:END_ID(CaseType)', count(*)
FROM reports WHERE unique_key IS NOT NULL AND primary_type IS NOT NULL
