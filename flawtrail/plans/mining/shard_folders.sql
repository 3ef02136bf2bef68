-- The list of folders for the column reference.
CASE
    WHEN starts_with(reference, 'VU#') THEN if(regexp_matches(reference, '^VU#\p{Nd}{2}'), ['VU', reference[4:5]], NULL)
    WHEN len(string_split(reference, '-')) > 2 THEN list_filter(
        list_filter(
            string_split(reference, '-'),
            lambda part, i: NOT starts_with(reference, 'CNVD-')
                OR i IS DISTINCT FROM list_position(string_split(reference, '-'), 'C')
        )[:-2],
        lambda part: part <> ''
    )
    WHEN regexp_matches(reference, '^[A-Za-z]+\p{Nd}+-\p{Nd}')
        THEN [regexp_extract(reference, '^[A-Za-z]+'), regexp_extract(reference, '\p{Nd}+')]
    WHEN regexp_matches(reference, '^[A-Za-z]+-\p{Nd}')
        THEN [regexp_extract(reference, '^[A-Za-z]+'), regexp_extract(reference, '\p{Nd}{1,2}')]
END
