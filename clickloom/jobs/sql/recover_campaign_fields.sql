WITH pieces AS (
    SELECT event_id, unnest(listed) AS piece, generate_subscripts(listed, 1) AS place
    FROM (SELECT event_id, string_split(regexp_replace(page_urlquery, '^\?', ''), '&') AS listed FROM classified)
),
first_pieces AS (
    SELECT
        event_id,
        split_part(piece, '=', 1) AS tag,
        replace(regexp_extract(arg_min(piece, place), '=(.*)', 1), '+', ' ') AS encoded
    FROM pieces
    GROUP BY ALL
),
-- The text is cut into well-formed UTF-8 sequences, stray bytes, which become U+FFFD, and everything else.
decoded AS (
    SELECT event_id, tag, url_decode(array_to_string([
        if(part SIMILAR TO '(?i)%[89a-f].', '%EF%BF%BD', part)
        FOR part IN regexp_extract_all(encoded, '(?i)%[cd].%[89ab].|%e.(%[89ab].){2}|%f[0-4](%[89ab].){3}|%..|[^%]+')
    ], '')) AS tag_value
    FROM first_pieces
    WHERE tag IN ('utm_source', 'utm_medium', 'utm_campaign') AND encoded SIMILAR TO '([^%]|%[0-9a-fA-F]{2})+'
),
tags AS (SELECT event_id AS tagged_id, map(list(tag), list(tag_value)) AS tag_values FROM decoded GROUP BY ALL)
SELECT event_id, filled[1] AS mkt_source, filled[2] AS mkt_medium, filled[3] AS mkt_campaign, recovered
FROM (
    SELECT
        event_id,
        [
            coalesce(mkt_source, tag_values['utm_source']),
            coalesce(mkt_medium, tag_values['utm_medium']),
            coalesce(mkt_campaign, tag_values['utm_campaign'])
        ] AS filled,
        (list_count(filled) - list_count([mkt_source, mkt_medium, mkt_campaign]))::INT AS recovered
    FROM classified JOIN tags ON event_id IS NOT DISTINCT FROM tagged_id
)
WHERE recovered > 0
