-- The normal form of the column raw_id.
CASE
    WHEN regexp_matches(raw_id, '(?i)^(CVE|BID|OSVDB|CNVD|CNNVD)\P{Nd}')
        THEN upper(regexp_extract(raw_id, '(?i)^(CVE|BID|OSVDB|CNVD|CNNVD)'))
            || '-' || array_to_string(regexp_extract_all(raw_id, '\p{Nd}+'), '-')
    WHEN regexp_matches(raw_id, '(?i)^(EUVD|GSD)')
        THEN replace(upper(regexp_extract(raw_id, '^.*[-_]')), '_', '-')
            || repeat('0', 4 - length(ltrim(regexp_extract(raw_id, '[0-9]+$'), '0')))
            || ltrim(regexp_extract(raw_id, '[0-9]+$'), '0')
    WHEN raw_id ILIKE 'GHSA%' THEN replace(upper(raw_id), '_', '-')
    WHEN raw_id ILIKE 'securityfocus%' THEN 'BID-' || regexp_extract(raw_id, '\p{Nd}+$')
    WHEN raw_id ILIKE 'kb.%' THEN 'VU#' || regexp_extract(raw_id, '\p{Nd}+$')
    WHEN raw_id ILIKE 'bugs.%' OR raw_id ILIKE 'code.google.com%' THEN 'GPZ-' || regexp_extract(raw_id, '\p{Nd}+$')
    ELSE upper(raw_id)
END
