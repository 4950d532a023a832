-- The same as typed_cells, for the text columns of the complaint table.
WITH cells AS (
    SELECT column_name, coalesce(written, '') AS cell_value
    FROM service_requests UNPIVOT INCLUDE NULLS (written FOR column_name IN (
        created_date, closed_date, agency, complaint_type, complaint_detail,
        incident_zip, incident_address, borough, latitude, longitude
    ))
)
${cell_typing}
