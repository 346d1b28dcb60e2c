"""The analysis tables worked out row by row in plain Python, as what the jobs are compared with."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa

MEASURES = [("popularity", pa.float64()), ("revenue", pa.int64()), ("vote_average", pa.float64()), ("vote_count", pa.int32())]
FILM = [("id", pa.int32()), ("title", pa.string()), ("release_year", pa.int32())]
CLEANED = pa.schema([*FILM, *MEASURES, ("genre_id", pa.int32())])
ANALYSIS = pa.schema([*FILM, ("genre_name", pa.string()), *MEASURES])
TITLES = pa.schema([*FILM, ("genres", pa.string()), *MEASURES, ("revenue_per_popularity_point", pa.float64())])
STATISTICS = pa.schema([("genre_name", pa.string()), ("release_year", pa.int32()), ("avg_popularity", pa.float64()), ("avg_revenue", pa.float64()), ("nb_films", pa.int64()), ("popularity_revenue_correlation", pa.float64())])


def cleaned(films: list[dict]) -> list[dict]:
    rows = []
    for film in films:
        if film["release_date"] and film["popularity"] is not None and (film["revenue"] or 0) > 0:
            rows += [film | {"release_year": film["release_date"].year, "genre_id": genre} for genre in film["genre_ids"] or ()]
    return rows


def analysis(rows: list[dict], genres: dict[int, str], since: int) -> list[dict]:
    return [row | {"genre_name": genres[row["genre_id"]]} for row in rows if row["genre_id"] in genres and row["release_year"] >= since]


def grouped(rows: list[dict], *keys: str) -> list[tuple[dict, list[dict]]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[k] for k in keys)].append(row)
    return [(dict(zip(keys, key)), group) for key, group in groups.items()]


def titles(rows: list[dict]) -> list[dict]:
    out = []
    for key, group in grouped(rows, "id", "title", "release_year"):
        most = {m: max((r[m] for r in group if r[m] is not None), default=None) for m, _ in MEASURES}
        names = {r["genre_name"] for r in group} - {None}
        out.append(key | most | {
            "genres": ", ".join(sorted(names, key=str.encode)) if names else None,
            "revenue_per_popularity_point": most["revenue"] / most["popularity"] if most["popularity"] > 0 else None,
        })
    return out


def correlation(x: list[float], y: list[float]) -> float | None:
    if min(x) == max(x) or min(y) == max(y):
        return None
    mx, my = math.fsum(x) / len(x), math.fsum(y) / len(y)
    dx, dy = [a - mx for a in x], [b - my for b in y]
    return math.fsum(a * b for a, b in zip(dx, dy)) / math.sqrt(math.fsum(a * a for a in dx) * math.fsum(b * b for b in dy))


def statistics(rows: list[dict]) -> list[dict]:
    out = []
    for key, group in grouped(rows, "genre_name", "release_year"):
        x, y = [r["popularity"] for r in group], [r["revenue"] for r in group]
        out.append(key | {
            "avg_popularity": math.fsum(x) / len(x), "avg_revenue": sum(y) / len(y),
            "nb_films": len({r["id"] for r in group} - {None}), "popularity_revenue_correlation": correlation(x, y),
        })
    return out


def tables(films: list[dict], genres: dict[int, str], since: int = 2018) -> dict[str, pa.Table]:
    """All analysis tables of ``films``. The catalogue's reference year is 2026, eight years after 2018."""
    clean = cleaned(films)
    named = analysis(clean, genres, since)
    of = {"movies_cleaned": (clean, CLEANED), "movies_analysis": (named, ANALYSIS), "title_analysis": (titles(named), TITLES), "genre_year_statistics": (statistics(named), STATISTICS)}
    return {name: pa.Table.from_pylist([{c: r[c] for c in schema.names} for r in rows], schema) for name, (rows, schema) in of.items()}
