-- A time is valid if parsing and printing it gives the same text back.
WITH split AS (
    SELECT line_id, list_transform(string_split(line_text, ','), lambda field: nullif(field, '')) AS fields
    FROM raw_order_file_lines WHERE line_no <> 1
), judged AS (
    SELECT line_id, fields,
           list_filter(list_append(fields[4:6], fields[7] || ' 00:00:00'), lambda written:
               written < '0001' OR length(written) <> 19
               OR strftime(try_strptime(written, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM written
           ) AS invalid,
           CASE WHEN len(fields) <> 7 THEN 'field_count' WHEN len(invalid) > 0 THEN 'bad_time' END AS reject_reason
    FROM split
)
SELECT line_id, kept[1] AS order_id, kept[2] AS customer_id, kept[3] AS order_status,
       kept[4]::TIMESTAMP AS order_purchase_timestamp, kept[5]::TIMESTAMP AS order_approved_at,
       kept[6]::TIMESTAMP AS order_delivered_timestamp, kept[7]::DATE AS order_estimated_delivery_date, reject_reason
FROM (SELECT *, CASE WHEN reject_reason IS NULL THEN fields END AS kept FROM judged)
