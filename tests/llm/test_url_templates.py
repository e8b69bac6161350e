"""Templates learned from judged addresses, against a plain version of the same rules."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pointshape.llm import urls

RULES = [("shop.test", "/es/", "block"), ("shop.test", "/user/a", "block"), ("shop.test", "/user/b", "allow")]


def plain_templates(shapes: Counter) -> dict[tuple, tuple]:
    """The template of every (host, parts), grown over whole paths without any stop."""
    found = {shape: () for shape in shapes}
    for level in range(max((len(parts) for _, parts in shapes), default=0)):
        values = defaultdict(Counter)
        for (host, parts), n in shapes.items():
            if len(parts) > level:
                values[host, found[host, parts]][parts[level]] += n
        for host, parts in shapes:
            if len(parts) > level:
                seen = values[host, found[host, parts]]
                varies = 2 * sum(n == 1 for n in seen.values()) >= seen.total() + 8
                found[host, parts] += ("*" if varies else parts[level],)
    return found


def plain_shares(counts: dict[tuple, tuple[int, int]]) -> dict[tuple, float]:
    siblings = defaultdict(list)
    for (host, template), (n, bad) in counts.items():
        fixed = [i for i, x in enumerate(template) if x != "*"]
        place = template[: fixed[-1]] + ("",) + template[fixed[-1] + 1 :] if fixed else template
        if n:
            siblings[host, place].append((bad / n, n, bad, (host, template)))
    shares = dict.fromkeys(counts, 0.25)
    for rows in siblings.values():
        groups = []
        for share, n, bad, name in sorted(rows):
            if groups:
                last_share, last_n, last_bad, _ = groups[-1][-1]
                p = (bad + last_bad) / (n + last_n)
            if groups and share - last_share <= math.sqrt(p * (1 - p) * (1 / n + 1 / last_n)):
                groups[-1].append((share, n, bad, name))
            else:
                groups.append([(share, n, bad, name)])
        for group in groups:
            for *_, name in group:
                shares[name] = (sum(x[2] for x in group) + 1) / (sum(x[1] for x in group) + 4)
    return shares


def made_up_addresses() -> list[str | None]:
    """Languages, user names that vary, deeper paths, repeated and malformed addresses."""
    pick = random.Random(3)
    name = lambda: "".join(pick.choices("abcdefgh", k=6))
    found = [f"http://shop.test/{pick.choice(['es', 'de', 'en', 'fr'])}/{i}" for i in range(60)]
    found += [f"http://shop.test/user/{name()}/{pick.choice(['photos', 'posts'])}/{name()}" for _ in range(200)]
    found += [f"http://small.test/{x}/1" for x in ("es", "de")] + ["http://shop.test/" + "a/" * 3000] * 20
    return found + found[:30] + ["http://shop.test", "http://shop.test//", "nothing", "", None]


def test_templates_and_shares_equal_a_plain_version(spark):
    pages = spark.createDataFrame(list(enumerate(made_up_addresses())), "page_id long, url string")
    rows = urls.judge(pages, rules=RULES).collect()
    assert len(rows) == pages.count()
    own = lambda path: tuple("*" if any(c.isdigit() for c in x) or len(x) > 40 else x for x in path.split("/") if x)
    templates = plain_templates(Counter((r.host, own(r.path)) for r in rows))
    counts = defaultdict(lambda: (0, 0))
    for r in rows:
        name = (r.host, templates[r.host, own(r.path)])
        n, bad = counts[name]
        counts[name] = (n + (r.rule is not None), bad + (r.rule is not None and r.verdict == "block"))
    shares = plain_shares(counts)
    for r in rows:
        template = templates[r.host, own(r.path)]
        assert r.template == "/" + "/".join(template)
        assert math.isclose(r.share, shares[r.host, template])
        assert r.rule or r.verdict == ("block" if r.share >= 0.5 else "allow")
    assert "/user/*/photos/*" in {r.template for r in rows}


def test_branches_without_judged_addresses_are_not_blocked_for_their_neighbours(spark):
    addresses = [f"http://shop.test/{x}/{i}" for x in ("es", "de", "en") for i in range(5)]
    rows = urls.judge(spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string"), rules=RULES).collect()
    assert {(r.path.split("/")[1], r.verdict) for r in rows} == {("es", "block"), ("de", "allow"), ("en", "allow")}


def test_unjudged_addresses_follow_their_template(spark):
    """User names vary, so addresses of other users follow those that a rule blocks."""
    addresses = [f"http://shop.test/user/{x}" for x in ("aa ab ac ad ae af ag ah ai aj ak al am an ca da").split()]
    rows = urls.judge(spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string"), rules=RULES).collect()
    assert {(r.template, r.verdict) for r in rows} == {("/user/*", "block")}


def test_no_addresses_give_no_rows(spark):
    assert urls.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
