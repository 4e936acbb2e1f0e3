"""Brute-force references and error-bound checks for queries that cannot be expressed in SQL.

Each check takes a query's result rows and a function that runs SQL over the same data folder.
"""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tests.support import assert_same_rows


class Graph:
    """An in-memory link graph stored as adjacency lists."""

    def __init__(self, adjacency):
        self.out = defaultdict(list)
        self.into = defaultdict(list)
        self.pages = sorted(
            {node for page, links in adjacency for node in (page, *links)}
        )
        self.declared = {page for page, _ in adjacency}
        for page, links in adjacency:
            self.out[page] += links
            for target in links:
                self.into[target].append(page)

    @classmethod
    def read(cls, sql, kind="numbered", clause=""):
        return cls(
            sql(f"{kind}_adjacency", f"SELECT page, links FROM adjacency {clause}")
        )

    def layers(self, sources, *directions):
        visited = frontier = set(sources)
        while frontier:
            yield frontier
            frontier = {
                nbr for page in frontier for adj in directions for nbr in adj[page]
            } - visited
            visited = visited | frontier

    def reachable(self, page, *directions):
        return set().union(*self.layers([page], *directions))

    def strong_components(self):
        """Find strongly connected components by intersecting forward and backward reachability.

        Paths within a component never cross another, so each can be removed once it is found.
        """
        successors = {page: set(self.out[page]) for page in self.pages}
        predecessors = {page: set(self.into[page]) for page in self.pages}
        components, assigned = [], set()
        for page in sorted(
            self.pages, key=lambda p: -len(successors[p]) * len(predecessors[p])
        ):
            if page not in assigned:
                components.append(
                    self.reachable(page, successors)
                    & self.reachable(page, predecessors) - assigned
                )
                assigned |= components[-1]
                for member in components[-1]:
                    successors[member] = predecessors[member] = ()
        return components

    def traps(self):
        return [
            component
            for component in self.strong_components()
            if all(
                self.out[page] and component.issuperset(self.out[page])
                for page in component
            )
        ]

    def ten_rounds(self, beta, teleport_set):
        teleport = {
            page: (page in teleport_set) / len(self.pages) for page in self.pages
        }
        ranks = {page: teleport[page] * (page in self.declared) for page in self.pages}
        for _ in range(10):
            ranks = {
                page: beta
                * sum(ranks[src] / len(self.out[src]) for src in self.into[page])
                + (1 - beta) * teleport[page]
                for page in self.pages
            }
        return ranks

    def dead_ends(self):
        removed, iteration = {}, 0
        while dangling := [
            page
            for page in self.pages
            if page not in removed
            and all(target in removed for target in self.out[page])
        ]:
            iteration += 1
            removed.update(dict.fromkeys(dangling, iteration))
        return removed

    def limit_ranks(self, spread_dead_ends):
        index = {page: i for i, page in enumerate(self.pages)}
        edges = [
            (index[page], index[target])
            for page in self.pages
            for target in self.out[page]
        ]
        src, dst = np.array(edges, dtype=int).reshape(-1, 2).T
        n = len(index)
        degree = np.bincount(src, minlength=n)
        ranks = np.zeros(n)
        for _ in range(200 if n else 0):
            dangling_share = ranks[degree == 0].sum() / n if spread_dead_ends else 0
            ranks = (
                0.85 * (np.bincount(dst, ranks[src] / degree[src], n) + dangling_share)
                + 0.15 / n
            )
        return dict(zip(self.pages, ranks))

    def modularity(self, labels):
        edges = {frozenset((a, b)) for a in self.pages for b in self.out[a] if a != b}
        volumes = Counter(labels[node] for edge in edges for node in edge)
        coverage = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
        return coverage - sum(
            (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
        )


def pagerank_converged(rows, sql):
    expected = Graph.read(sql, "named").limit_ranks(spread_dead_ends=True)
    assert sorted(row.page for row in rows) == sorted(expected)
    assert all(abs(rank / expected[page] - 1) <= 0.001 for page, rank in rows)


def pagerank_refresh(rows, sql):
    latest = "QUALIFY line_id = max(line_id) OVER (PARTITION BY page)"
    old_pages = set(
        Graph.read(sql, clause=f"WHERE file_date < '2023-07-01' {latest}").pages
    )
    expected = Graph.read(sql, clause=latest).limit_ranks(spread_dead_ends=False)
    assert_same_rows(
        [(r.page, r.is_new) for r in rows], [(p, p not in old_pages) for p in expected]
    )
    assert all(abs(row.rank / expected[row.page] - 1) <= 0.01 for row in rows)


def hubs_and_authorities(rows, sql):
    graph = Graph.read(sql)

    def propagate_scores(scores, adj):
        sums = {
            page: sum(scores[nbr] for nbr in set(adj[page]) - {page})
            for page in graph.pages
        }
        total = sum(sums.values()) or 1
        return {page: value / total for page, value in sums.items()}

    hubs = dict.fromkeys(graph.pages, 1)
    for _ in range(10):
        authorities = propagate_scores(hubs, graph.into)
        hubs = propagate_scores(authorities, graph.out)
    assert_same_rows(
        rows, [(page, hubs[page], authorities[page]) for page in graph.pages]
    )


def spider_traps(rows, sql):
    graph, expected = Graph.read(sql, "named"), []
    for trap in graph.traps():
        external_sources = {
            source for page in trap for source in graph.into[page]
        } - trap
        expected += [
            (page, min(trap), len(trap), len(external_sources)) for page in trap
        ]
    assert_same_rows(rows, expected)


def link_spam_mass(rows, sql):
    graph, league = Graph.read(sql), {page for (page,) in sql("league", "FROM league")}
    ranks = graph.ten_rounds(0.85, set(graph.pages))
    trust = graph.ten_rounds(0.85, league)
    assert_same_rows(
        [r[:4] for r in rows], [(p, p in league, ranks[p], trust[p]) for p in ranks]
    )
    assert all(
        abs(row.spam_mass - 1 + trust[row.page] / ranks[row.page]) < 1e-9
        for row in rows
    )


def trap_rank_share(rows, sql):
    graph, expected = Graph.read(sql, "named"), []
    runs = [graph.ten_rounds(beta, set(graph.pages)) for beta in (1, 0.85)]
    totals = [sum(ranks.values()) for ranks in runs]
    for trap in graph.traps():
        undamped, damped = (sum(ranks[page] for page in trap) for ranks in runs)
        expected.append(
            (
                min(trap),
                len(trap),
                undamped,
                undamped / totals[0],
                damped,
                damped / totals[1],
            )
        )
    assert_same_rows(rows, expected)


def number_named_pages(rows, sql):
    lines = sql(
        "named_adjacency", "SELECT line_id, file_date, page, links FROM adjacency"
    )
    ids = {}
    for _, name in sorted(
        (day, name) for _, day, page, links in lines for name in (page, *links)
    ):
        ids.setdefault(name, len(ids) + 1)
    expected = [
        (line_id, p, ids[p], list(map(ids.get, links)))
        for line_id, _, p, links in lines
    ]
    assert_same_rows(rows, expected)


def dead_end_pruning(rows, sql):
    graph = Graph.read(sql, "named")
    removed = graph.dead_ends()
    assert_same_rows(rows, [(page, removed.get(page)) for page in graph.pages])


def pagerank_without_dead_ends(rows, sql):
    graph = Graph.read(sql, "named")
    remaining = set(graph.pages) - set(graph.dead_ends())
    degrees = {
        page: sum(target in remaining for target in graph.out[page])
        for page in remaining
    }
    ranks = {page: 1 / len(remaining) for page in remaining}
    for _ in range(10):
        contribs = {
            p: sum(ranks[s] / degrees[s] for s in graph.into[p]) for p in remaining
        }
        ranks = {
            page: 0.85 * contribs[page] + 0.15 / len(remaining) for page in remaining
        }
    assert_same_rows(rows, ranks.items())
    assert not rows or math.isclose(sum(row.rank for row in rows), 1)


def link_components(rows, sql):
    graph, expected = Graph.read(sql), {}
    for page in graph.pages:
        if page not in expected:
            component = graph.reachable(page, graph.out, graph.into)
            expected.update(
                {member: (member, page, len(component)) for member in component}
            )
    assert_same_rows(rows, expected.values())


def link_bow_tie(rows, sql):
    graph = Graph.read(sql)
    components = sorted((-len(scc), min(scc), scc) for scc in graph.strong_components())
    regions = dict.fromkeys(graph.pages, "other")
    for _, min_id, core in components[:1]:
        regions.update(dict.fromkeys(graph.reachable(min_id, graph.into), "in"))
        regions.update(dict.fromkeys(graph.reachable(min_id, graph.out), "out"))
        regions.update(dict.fromkeys(core, "core"))
    expected = [
        (p, min_id, len(scc), regions[p]) for _, min_id, scc in components for p in scc
    ]
    assert_same_rows(rows, expected)


def league_link_distance(rows, sql):
    graph = Graph.read(sql)
    distances = defaultdict(list)
    for member in {page for (page,) in sql("league", "FROM league")} & set(graph.pages):
        for distance, layer in enumerate(graph.layers([member], graph.out)):
            for page in layer:
                distances[page].append((distance, member))
    assert_same_rows(
        rows, [(p, *min(distances[p], default=(None, None))) for p in graph.pages]
    )


def link_communities(rows, sql):
    graph = Graph.read(sql)
    members = defaultdict(list)
    assert sorted(row.page for row in rows) == graph.pages
    for row in rows:
        members[row.community].append(row.page)
    for page, community, size in rows:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert size == 1 or set(graph.out[page] + graph.into[page]) - {page}


def approx_page_reach(rows, sql):
    graph = Graph.read(sql)
    assert sorted(row.page for row in rows) == graph.pages
    reach_masks = {page: 1 << bit for bit, page in enumerate(graph.pages)}
    for _ in range(3):
        previous_masks = dict(reach_masks)
        for page in graph.pages:
            for target in graph.out[page]:
                reach_masks[page] |= previous_masks[target]
    counts = [(estimate, reach_masks[page].bit_count()) for page, estimate in rows]
    ratios = [
        estimate / exact for estimate, exact in counts if abs(estimate - exact) > 2
    ]
    assert all(0.5 <= ratio <= 2 for ratio in ratios)
    assert sum(abs(ratio - 1) > 0.25 for ratio in ratios) <= 0.1 * len(rows)


def recommend_links(rows, sql):
    graph = Graph.read(sql, clause="WHERE file_date < '2023-07-01'")
    ranks = defaultdict(list)
    pages = set(graph.pages)
    assert len({(row.page, row.target) for row in rows}) == len(rows)
    for page, target, rank in rows:
        assert page in graph.declared and target in pages
        assert target > 0 and target != page and target not in graph.out[page]
        ranks[page].append(rank)
    assert all(
        sorted(actual) == list(range(1, 11))[: len(actual)] for actual in ranks.values()
    )


def _resolve_identities(sql):
    def normalize(name):
        return name.strip("".join(map(chr, range(33)))).lower()

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    visits, blocks = Counter(), defaultdict(Counter)
    for last, first, visitee in sql("visits", "SELECT f[1], f[2], visitee FROM visits"):
        if normalize(last) and normalize(first):
            visits[normalize(last), normalize(first)] += 1
            blocks[normalize(first), visitee][normalize(last), normalize(first)] += 1
    pairs = (pair for block in blocks.values() for pair in combinations(block, 2))
    graph = Graph([(a, [b]) for a, b in pairs if is_one_edit_apart(a[0], b[0])])
    expected = []
    for spelling, count in visits.items():
        aliases = graph.reachable(spelling, graph.out, graph.into)
        canonical = min(aliases, key=lambda alias: (-visits[alias], alias))
        expected.append(
            (*spelling, count, canonical[0], sum(visits[alias] for alias in aliases))
        )
    return expected, blocks


def visitor_identities(rows, sql):
    assert_same_rows(rows, _resolve_identities(sql)[0])


def top_meetings_by_identity(rows, sql):
    identities, blocks = _resolve_identities(sql)
    canonical = {row[:2]: row[3] for row in identities}
    pairs = defaultdict(list)
    for (first, visitee), spellings in blocks.items():
        for spelling, count in spellings.items():
            pairs[f"{canonical[spelling]} {first}; {visitee}"].append(count)
    top = sorted(pairs, key=lambda pair: (sum(pairs[pair]), pair))[-10:]
    assert_same_rows(
        rows, [(p, sum(pairs[p]), len(pairs[p]), i) for i, p in enumerate(top, 1)]
    )


def approx_frequent_words(rows, sql):
    counts = dict(sql("title_words", "FROM word_counts"))
    total = sum(counts.values())
    assert {word for word in counts if counts[word] >= 0.002 * total} <= {
        row.word for row in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total and counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.001 * total


def approx_distinct_visitors(rows, sql):
    query = """SELECT feed, date_trunc('month', day)::DATE AS month, count(*),
                   count(DISTINCT visitor) FROM booked
                   GROUP BY CUBE (feed, month) HAVING count(*) > 0"""
    expected = {row[:3]: row[3] for row in sql("visits", query)}
    assert_same_rows([row[:3] for row in rows], expected)
    counts = [(row.visitors, expected[row[:3]]) for row in rows]
    errors = [
        abs(estimate / exact - 1)
        for estimate, exact in counts
        if abs(estimate - exact) > 2
    ]
    assert max(errors, default=0) <= 0.15 and sum(
        e > 0.05 for e in errors
    ) <= 0.05 * len(rows)


def sample_visits(rows, sql):
    query = """SELECT line_id, rtrim(line, ','), feed, date_trunc('month', file_date)
                   FROM visits WHERE minutes_early IS NOT NULL"""
    eligible = {row[:2]: ("all", *row[2:]) for row in sql("visits", query)}
    assert len(set(rows)) == len(rows)
    sampled = Counter(group for row in rows for group in eligible[tuple(row)])
    for group, n in Counter(
        group for groups in eligible.values() for group in groups
    ).items():
        assert abs(sampled[group] - n / 10) <= 1.5 * math.sqrt(n) + 1


def sample_visits_per_visitee(rows, sql):
    eligible = sql(
        "visits", "SELECT line_id, visitee FROM visits WHERE minutes_early IS NOT NULL"
    )
    totals = Counter(row[1] for row in eligible)
    sampled = Counter(row.visitee for row in rows)
    assert len({row[:2] for row in rows} & set(eligible)) == len(rows)
    assert sampled == {visitee: min(total, 20) for visitee, total in totals.items()}
    assert all(row.weight == totals[row.visitee] / sampled[row.visitee] for row in rows)


def punctuality_from_sample(rows, sql):
    hours = sql("hours", "SELECT hour, visits, late / visits FROM hours")
    actual = {row.hour: row for row in rows}
    assert set(actual) <= {hour for hour, *_ in hours}
    for hour, n, late_rate in hours:
        _, sampled, visits, estimate, std_error = actual.get(hour, (hour, 0, 0, 0, 0))
        assert (
            abs(sampled - n / 10) <= 1.5 * math.sqrt(n) + 2 and visits == 10 * sampled
        )
        if sampled:
            assert abs(estimate - late_rate) <= 2.5 / math.sqrt(sampled)
            assert math.isclose(
                std_error, math.sqrt(estimate * (1 - estimate) / sampled)
            )


def predict_solved_questions(rows, sql):
    holdout_query = """SELECT id, accepted FROM questions
               WHERE answer_count > 0 AND first_date >= '2023-07-01'"""
    assert_same_rows([row[:2] for row in rows], sql("current_posts", holdout_query))
    assert all(0 <= row.probability <= 1 for row in rows)


def predict_no_shows(rows, sql):
    holdout_query = (
        "SELECT line_id, arrival_ts IS NULL FROM booked WHERE day >= '2023-07-01'"
    )
    assert_same_rows([row[:2] for row in rows], sql("visits", holdout_query))
    assert all(0 <= row.probability <= 1 for row in rows)


def predict_minutes_early(rows, sql):
    holdout_query = "SELECT line_id, minutes_early FROM timed WHERE day >= '2023-07-01'"
    assert_same_rows([row[:2] for row in rows], sql("visits", holdout_query))
    assert all(math.isfinite(row.predicted) for row in rows)


def forecast_daily_bookings(rows, sql):
    query = """
        SELECT building, day, count(DISTINCT nullif(booking, ''))
        FROM (
            SELECT DISTINCT building, DATE '2023-12-01' + unnest(range(28))::INT AS day
            FROM booked WHERE booking != '' AND appt_ts < '2023-12-01'
        ) LEFT JOIN booked USING (building, day) GROUP BY ALL"""
    assert_same_rows([row[:3] for row in rows], sql("visits", query))
    assert all(0 <= row.forecast < math.inf for row in rows)


def cluster_questions(rows, sql):
    query = """SELECT id, coalesce(score, 0), answer_count,
                   (SELECT coalesce(max(score), 0) FROM answers a WHERE a.parent_id = q.id)
                   FROM questions q"""
    assert_same_rows([row[:4] for row in rows], sql("current_posts", query))
    assert {row.cluster for row in rows} <= set(range(8))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})


def title_topics(rows, sql):
    pages = sql(
        "page_titles",
        "SELECT page FROM page_titles WHERE page NOTNULL AND title NOTNULL",
    )
    assert_same_rows([row[:1] for row in rows], pages)
    assert all(0 < row.probability <= 1 for row in rows)
    assert len({(row.topic, *row.topic_words) for row in rows}) == len(
        {row.topic for row in rows}
    )
