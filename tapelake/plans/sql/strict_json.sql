-- The column content as JSON if it is exactly one strict value. DuckDB alone would also take
-- NaN, Infinity and trailing commas.
CASE WHEN json_valid(content) AND NOT regexp_matches(
    regexp_replace(content, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
) THEN content::JSON END
