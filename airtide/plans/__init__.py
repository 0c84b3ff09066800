"""Named jobs: each reads the tables of a root folder and returns one result frame."""
