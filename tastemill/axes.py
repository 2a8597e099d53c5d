"""The user and song axes of the interaction matrix, and their column names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Axis:
    name: str
    id_column: str

    @property
    def index_column(self) -> str:
        return f"{self.name}_index"

    @property
    def opposite(self) -> Axis:
        return SONG if self == USER else USER


USER = Axis("user", "msno")
SONG = Axis("song", "song_id")
AXES = (USER, SONG)

PAIR_COLUMNS = [USER.id_column, SONG.id_column]
