-- Whether the column fpath lies outside the generated index folders.
NOT coalesce(list_contains(string_split(fpath, '/'), 'db'), false)
