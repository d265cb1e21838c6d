WITH keyed AS (
    SELECT site_id, name,
           list_transform(regexp_extract_all(name, '[0-9]+|[^0-9]+'), lambda r:
               CASE WHEN regexp_matches(r, '^[0-9]')
                    THEN {'kind': 0, 'digits': length(ltrim(r, '0')), 'value': ltrim(r, '0'), 'width': length(r), 'text': ''}
                    ELSE {'kind': 1, 'digits': 0, 'value': '', 'width': 0, 'text': r} END) AS k
    FROM sites
)
SELECT site_id, name, row_number() OVER (ORDER BY k NULLS LAST, site_id) - 1 AS ordinal
FROM keyed
