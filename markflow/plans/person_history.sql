WITH valid AS (
    SELECT seq, json_extract_string(body, '$.id') AS person_id,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.modified'), '.*T.*(Z|[+-][0-9:]+)')
                THEN TRY_CAST(json_extract_string(body, '$.modified') AS TIMESTAMPTZ) END AS modified,
           json_extract_string(body, '$.organisation') AS organisation,
           json_extract_string(body, '$.assessorgroup') AS assessorgroup,
           CASE WHEN lower(json_extract_string(body, '$.status')) = 'inactive' THEN 1 ELSE 0 END AS suspended
    FROM people_feed
    WHERE CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
               THEN list_has_all(json_keys(body), ['id', 'username', 'firstname', 'lastname', 'email', 'mobile', 'landline',
                    'organisation', 'modified', 'assessorgroup', 'trainingsupervisorid', 'agents']) ELSE false END
), latest AS (
    SELECT person_id, modified, arg_max({'o': organisation, 'g': assessorgroup, 's': suspended}, seq) AS state
    FROM valid WHERE person_id <> '' AND modified IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, lag(state) OVER w AS earlier, row_number() OVER w AS place
    FROM latest WINDOW w AS (PARTITION BY person_id ORDER BY modified)
)
SELECT person_id, modified AT TIME ZONE 'UTC' AS valid_from,
       lead(modified AT TIME ZONE 'UTC') OVER (PARTITION BY person_id ORDER BY modified) AS valid_to,
       state.o AS organisation, state.g AS assessorgroup, state.s AS suspended
FROM marked WHERE place = 1 OR state IS DISTINCT FROM earlier
