-- The rows of `messages` with their JSON `object` and `readings`, and the first general fault.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
                    AND NOT regexp_matches(regexp_replace(text, '"(\\.|[^"\\])*"', '0', 'g'),
                                           '(?i)nan|inf|,\s*[\]}]') THEN text END::JSON AS object
    FROM messages
), read AS (
    SELECT *, [CASE WHEN regexp_full_match(
                        member, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
                    THEN coalesce(try_cast(member AS DOUBLE), 'inf'::DOUBLE) ELSE 0 END
               FOR member IN json_extract_string(object, ['lat', 'lng', 'speed'])] AS readings
    FROM objects
)
SELECT *, CASE WHEN coalesce(text, '') = '' THEN 'empty'
               WHEN object IS NULL THEN 'malformed'
               WHEN NOT list_has_all(json_keys(object), required) THEN 'missing_field'
               WHEN NOT list_bool_and([isfinite(r) FOR r IN readings]) THEN 'not_finite'
          END AS fault
FROM read
