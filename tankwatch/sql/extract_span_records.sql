WITH newest AS (
    SELECT d.* FROM published_docs d
    JOIN (SELECT title, max(doc_seq) AS doc_seq FROM published_docs GROUP BY title) m
      ON d.title = m.title AND d.doc_seq = m.doc_seq
),
spans AS (
    SELECT title, doc_seq, unnest(regexp_extract_all(html, '<span>([^\r\n]*?)</span>', 1)) AS record,
           unnest(generate_series(0, len(regexp_extract_all(html, '<span>([^\r\n]*?)</span>', 1)) - 1)) AS ordinal
    FROM newest
)
SELECT title, doc_seq, CAST(ordinal AS INTEGER) AS ordinal, record, string_split(record, '|') AS fields
FROM spans
