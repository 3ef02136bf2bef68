-- The type of the column reference.
nullif(upper(regexp_extract(reference, '[\p{L}\p{N}_'']+')), '')
