WITH c AS {{distinct_commits}},
links AS (
    SELECT child.repo_id, child.hash, child.committer_date, c.committer_date AS parent_date
    FROM (SELECT repo_id, hash, committer_date, unnest(parents) AS parent FROM c) child
    LEFT JOIN c ON c.repo_id = child.repo_id AND c.hash = child.parent
    WHERE child.parent IS NOT NULL
)
SELECT repo_id, hash, 'repeated' AS problem FROM commits GROUP BY repo_id, hash HAVING count(*) > 1
UNION SELECT repo_id, hash, 'missing_parent' FROM links WHERE parent_date IS NULL
UNION SELECT repo_id, hash, 'before_parent' FROM links WHERE committer_date < parent_date
UNION SELECT repo_id, hash, 'authored_after_commit' FROM c WHERE author_date > committer_date
UNION SELECT repo_id, hash, 'unset_clock' FROM c WHERE year(author_date) < 1971 OR year(committer_date) < 1971
UNION SELECT repo_id, hash, 'no_author' FROM c WHERE author.email IS NULL OR trim(author.email, ' ') = ''
UNION SELECT repo_id, hash, 'no_diff' FROM c WHERE modifications IS NULL
