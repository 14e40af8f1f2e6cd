"""A brute-force film model for tests: DuckDB for cleaning, Python's ast for the list cells."""

from __future__ import annotations

import ast

import pandas as pd

from cinelake.functions.cleaning import MISSING_TOKENS
from cinelake.plans.model import CLEANED_EXPORTS_SQL, RATIO_SQL
from compare import duck

LISTS = ("genres", "production_companies")


def parse(text):
    """(is_literal, items) by plain ast, rejecting tuples, sets, operators and names."""
    try:
        tree = ast.parse(text.lstrip(" \t"), mode="eval")
    except SyntaxError:
        return False, None
    for node in ast.walk(tree):
        if isinstance(node, (ast.Tuple, ast.Set, ast.BinOp, ast.Call, ast.Name, ast.Attribute,
                             ast.Subscript, ast.Compare, ast.BoolOp, ast.Lambda)):
            return False, None
    try:
        value = ast.literal_eval(tree)
    except (ValueError, TypeError):
        return False, None
    if not isinstance(value, list):
        return True, None
    out = []
    for e in value:
        if isinstance(e, dict):
            i = e.get("id")
            i = i if type(i) is int and -(2**31) <= i < 2**31 else None
            n = e.get("name") if isinstance(e.get("name"), str) else None
            out.append((i, n))
    return True, out


class BruteModel:
    def __init__(self, folder: str):
        self.con = duck(folder)
        raw = self.con.execute("SELECT genres, production_companies FROM film_exports").df()
        self.parsed = {}
        self.records = {}
        for col in LISTS:
            cells = raw[col].where(~raw[col].isin(MISSING_TOKENS)).dropna()
            self.records[col] = cells.value_counts().to_dict()
            self.parsed[col] = {t: parse(t) for t in self.records[col]}
        self.lookup = {}
        for col in LISTS:
            texts = sorted((t for t, (_, items) in self.parsed[col].items() if items), key=lambda t: t.encode("utf-8"))
            self.lookup[col] = {t: i + 1 for i, t in enumerate(texts)}
        for col in LISTS:
            frame = pd.DataFrame({col: list(self.lookup[col]), "cid": list(self.lookup[col].values())})
            self.con.register(f"lookup_{col}", frame)
            bridge = [(cid, i) for t, cid in self.lookup[col].items() for i, _ in self.parsed[col][t][1]]
            self.con.register(f"bridge_{col}", pd.DataFrame(bridge, columns=["cid", "child"]).astype({"child": "Int64"}))
            dim = {(i, n) for t, (_, items) in self.parsed[col].items() if items for i, n in items}
            self.con.register(f"dim_{col}", pd.DataFrame(sorted(dim, key=repr), columns=["child", "name"]).astype({"child": "Int64"}))
        self.con.execute(f"""
            CREATE TABLE movies AS
            SELECT DISTINCT c.id AS movie_id, c.title, c.budget, c.revenue, {RATIO_SQL} AS budget_revenue_ratio,
              c.year, c.vote_average AS rating, CAST(g.cid AS BIGINT) AS genres_combinations_id,
              CAST(p.cid AS BIGINT) AS production_companies_combinations_id
            FROM ({CLEANED_EXPORTS_SQL}) AS c
            LEFT JOIN lookup_genres g ON c.genres = g.genres
            LEFT JOIN lookup_production_companies p ON c.production_companies = p.production_companies
            WHERE c.id IS NOT NULL""")

    def sql(self, query: str):
        return self.con.execute(query).fetchall()
