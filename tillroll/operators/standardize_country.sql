-- Each raw country spelling with its standardized name.
WITH s AS (SELECT Country AS raw_country, COUNT(*) AS lines FROM invoice_lines GROUP BY Country),
t AS (
  SELECT raw_country, lines,
         coalesce(array_to_string(list_transform(
           regexp_extract_all(
             regexp_replace(raw_country,
               '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g'),
             '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1),
           lambda r: upper(r[1]) || lower(r[2:])), ''), 'Nan') AS country
  FROM s
)
SELECT raw_country, country, raw_country IS NULL OR raw_country <> country AS changed, lines FROM t
