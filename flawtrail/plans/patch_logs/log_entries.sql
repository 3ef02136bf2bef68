-- The entries with a sound header, each with the list of its lines.
WITH cut AS (
    SELECT repo_path, page_no, generate_subscripts(entries, 1)::INTEGER AS entry_no,
        string_split(unnest(entries), chr(10)) AS lines
    FROM (
        SELECT DISTINCT repo_path, page_no, string_split(chr(10) || log_text, chr(10) || 'PEALENS|')[2:] AS entries
        FROM patch_logs
    )
),
typed AS (
    SELECT repo_path, page_no, entry_no, h.id AS commit_hash, h.name AS committer_name,
        timezone('UTC', TRY_CAST(h.authored AS TIMESTAMPTZ)) AS author_date,
        timezone('UTC', TRY_CAST(h.committed AS TIMESTAMPTZ)) AS committer_date, h.subject, lines
    FROM (
        SELECT *, regexp_extract(
            lines[1],
            '^([0-9a-f]{40}),(.*?),(' || {{iso_instant}} || '),(' || {{iso_instant}} || '),"(.*)"$',
            ['id', 'name', 'authored', 'committed', 'subject']
        ) AS h
        FROM cut
    )
)
SELECT * FROM typed WHERE author_date IS NOT NULL AND committer_date IS NOT NULL
