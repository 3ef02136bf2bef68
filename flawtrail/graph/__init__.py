"""Graph traversals of arbitrary depth: ancestry, renames, aliases, identities and forks."""
