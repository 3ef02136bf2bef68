-- The non-blank pieces between entry markers, with stripped lines and any reason to reject them.
WITH cut AS (
    SELECT repo_path, page_no, generate_subscripts(pieces, 1)::INTEGER - 1 AS piece_no, unnest(pieces) AS piece
    FROM (SELECT DISTINCT repo_path, page_no, string_split(log_text, 'PEALENS|') AS pieces FROM patch_logs)
),
stripped AS (
    SELECT * EXCLUDE (piece), list_transform(
        string_split(piece, chr(10)),
        lambda line: regexp_replace(line, '^' || {{space_class}} || '+|' || {{space_class}} || '+$', '', 'g')
    ) AS lines
    FROM cut
    WHERE NOT regexp_full_match(piece, {{space_class}} || '*')
),
parsed AS (
    SELECT * EXCLUDE (lines), lines[1] AS header, string_split(lines[1], ',') AS parts,
        list_filter(lines[2:], lambda line: starts_with(line, '+')) AS plus_lines
    FROM stripped
)
SELECT *,
    CASE
        WHEN len(parts) < 4 THEN 'short_header'
        WHEN contains(parts[3], '%aI') OR contains(parts[4], '%cI') THEN 'date_placeholder'
        WHEN len(plus_lines) = 0 THEN 'no_plus_lines'
        WHEN plus_lines[1] NOT LIKE '+++% %' THEN 'no_file_header'
    END AS reason
FROM parsed
