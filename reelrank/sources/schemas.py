"""Names and declared schemas of the input datasets."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Dataset:
    """A named input with its column types. Only ``optional`` columns may be missing from the data."""

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def named(self, name: str) -> "Dataset":
        """Return a copy of this dataset definition with a different name."""
        return replace(self, name=name)

    def require_columns(self, actual_columns: list[str]) -> None:
        """Raise if required columns are missing, since the Parquet reader would silently fill them with nulls."""
        missing = [
            name
            for name in self.columns
            if name not in actual_columns and name not in self.optional
        ]
        if missing:
            raise ValueError(f"{self.name} lacks the columns {', '.join(missing)}")


# Movie metadata columns, in source file order.
MOVIE_TEXT_COLUMNS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

# An ordered list of recommended or similar movies.
RECS_TYPE = "array<struct<mid: bigint, score: double>>"

LINE_COLUMNS = {"line_no": "bigint", "line": "string"}
MOVIE_LINES = Dataset("movie_lines", LINE_COLUMNS)
RATING_LINES = Dataset("rating_lines", LINE_COLUMNS)
TAG_LINES = Dataset("tag_lines", LINE_COLUMNS)

MOVIES = Dataset(
    "movies",
    {
        "row_id": "bigint",
        "mid": "bigint",
        **dict.fromkeys(MOVIE_TEXT_COLUMNS, "string"),
    },
)
RATINGS = Dataset(
    "ratings", {"uid": "bigint", "mid": "bigint", "score": "double", "ts": "bigint"}
)
USER_TAGS = Dataset(
    "user_tags", {"uid": "bigint", "mid": "bigint", "tag": "string", "ts": "bigint"}
)

RATED_SETS = Dataset("rated_sets", {"uid": "bigint", "mids": "array<bigint>"})
RECENT_LISTS = Dataset(
    "recent_lists", {"list_key": "string", "entries": "array<string>"}
)
NEIGHBOR_LISTS = Dataset(
    "stored_neighbors",
    {"mid": "bigint", "first_pos": "int", "recs": RECS_TYPE},
    optional=("first_pos",),
)
NEIGHBOR_PUBLICATIONS = Dataset(
    "neighbor_publications",
    {"row_id": "bigint", "from_offset": "bigint", "mid": "bigint", "recs": RECS_TYPE},
)
NEIGHBOR_PAIRS = Dataset(
    "neighbor_pairs",
    {"mid": "bigint", "other_mid": "bigint", "pos": "int", "score": "double"},
)
USER_FACTORS = Dataset("user_factors", {"uid": "bigint", "features": "array<float>"})
MOVIE_FACTORS = Dataset("movie_factors", {"mid": "bigint", "features": "array<float>"})

APP_LOG = Dataset(
    "app_log",
    {
        "log_offset": "bigint",
        "received_at": "timestamp",
        "host": "string",
        "payload": "binary",
    },
)
RATING_MESSAGES = Dataset(
    "rating_messages",
    {"msg_offset": "bigint", "received_at": "timestamp", "payload": "string"},
)
