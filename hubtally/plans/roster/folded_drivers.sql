-- Names and licences in the form in which they are compared.
SELECT driver_id,
       lower(trim(regexp_replace(driver_name, '[\s\v\x{00A0}]+', ' ', 'g'), ' ')) AS name,
       lower(trim(regexp_replace(license_number, '[\s\v\x{00A0}]+', ' ', 'g'), ' ')) AS licence
FROM driver_list
WHERE driver_id IS NOT NULL
