WITH n AS (
    SELECT request_source AS raw,
           lower(regexp_replace(request_source, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{001C}-\x{001F}]+$', '', 'g')) AS normalized_value
    FROM yellow_trips
)
SELECT normalized_value, count(DISTINCT raw) AS variants, count(*) AS rows, CAST(max(length(raw)) AS INTEGER) AS max_length
FROM n GROUP BY normalized_value
