"""DataFrame transformations. Users are keyed by ``msno`` and songs by ``song_id`` throughout."""
