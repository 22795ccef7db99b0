"""Reference graph metrics for a single network, given as a list of ``(src, dst, weight)`` edges."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations, permutations

Edge = tuple[str, str, float]


def build_networks(facts: Iterable[dict], *group_cols: str) -> dict[tuple, list[Edge]]:
    networks = defaultdict(list)
    for fact in facts:
        key = tuple(fact[column] for column in group_cols)
        if fact["pass_count"] > 0 and None not in (
            *key,
            fact["passer"],
            fact["recipient"],
        ):
            networks[key].append(
                (fact["passer"], fact["recipient"], fact["pass_count"])
            )
    return networks


def players(edges: list[Edge]) -> set[str]:
    return {node for edge in edges for node in edge[:2]}


def merge_parallel_edges(edges: list[Edge]) -> list[Edge]:
    weights = Counter()
    for src, dst, weight in edges:
        weights[src, dst] += weight
    return [(*pair, weight) for pair, weight in weights.items()]


def remove_self_loops(edges: list[Edge]) -> list[Edge]:
    return [edge for edge in edges if edge[0] != edge[1]]


def pagerank(
    edges: list[Edge], iterations: int = 20, origin: str | None = None
) -> dict[str, float]:
    edges, out_weights = merge_parallel_edges(edges), Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = teleport_scores = {
        node: 0.15 if origin in (None, node) else 0.0 for node in players(edges)
    }
    for _ in range(iterations):
        previous_scores = scores
        scores = dict(teleport_scores)
        for src, dst, weight in edges:
            scores[dst] += 0.85 * previous_scores[src] * weight / out_weights[src]
    return scores


def rank_top_players(
    scores: dict[str, float], top_n: int
) -> list[tuple[int, str, float]]:
    ranked = sorted(scores, key=lambda player: (-round(scores[player], 9), player))
    return [
        (rank, player, scores[player])
        for rank, player in enumerate(ranked[:top_n], start=1)
    ]


def personalized_pagerank(edges: list[Edge]) -> list[tuple]:
    rows = []
    for origin in players(edges):
        scores = {
            node: score
            for node, score in pagerank(edges, origin=origin).items()
            if score and node != origin
        }
        rows += [(origin, *row) for row in rank_top_players(scores, 3)]
    return rows


def shortest_paths(edges: list[Edge]) -> dict[str, dict[str, tuple[int, int]]]:
    """Return the hop count and number of shortest paths from each source to each reachable player, using BFS."""
    successors = defaultdict(Counter)
    for src, dst, _ in edges:
        successors[src][dst] += 1
    paths = {}
    for source in players(edges):
        paths[source], frontier, hops = {}, {source: 1}, 0
        while frontier:
            paths[source] |= {
                node: (hops, path_count) for node, path_count in frontier.items()
            }
            next_frontier, hops = Counter(), hops + 1
            for node, path_count in frontier.items():
                next_frontier.update(
                    {
                        dst: path_count * n
                        for dst, n in successors[node].items()
                        if dst not in paths[source]
                    }
                )
            frontier = next_frontier
    return paths


def _sum_path_fractions(
    paths: dict,
    entry_node: str,
    exit_node: str,
    hops: int,
    excluded_endpoint: str | None,
) -> float:
    """Sum the fractions of shortest paths that pass through ``entry_node`` and, ``hops`` later, ``exit_node``."""
    return sum(
        reachable[entry_node][1] * path_count / reachable[target][1]
        for source, reachable in paths.items()
        if entry_node in reachable and source != excluded_endpoint
        for target, (remaining_hops, path_count) in paths[exit_node].items()
        if target != excluded_endpoint
        and reachable[entry_node][0] + hops + remaining_hops == reachable[target][0]
    )


def betweenness(edges: list[Edge]) -> dict[str, float]:
    paths = shortest_paths(edges)
    return {
        node: float(_sum_path_fractions(paths, node, node, 0, node)) for node in paths
    }


def link_betweenness(edges: list[Edge]) -> list[tuple]:
    links = merge_parallel_edges(remove_self_loops(edges))
    paths = shortest_paths(links)
    return [
        (src, dst, _sum_path_fractions(paths, src, dst, 1, None))
        for src, dst, _ in links
    ]


def closeness(edges: list[Edge]) -> list[tuple]:
    rows = []
    for node, reachable in shortest_paths(edges).items():
        distances = [distance for distance, _ in reachable.values() if distance]
        rows.append(
            (
                node,
                len(distances),
                float(sum(1 / distance for distance in distances)),
                max(distances, default=0),
            )
        )
    return rows


def removal_impact(edges: list[Edge]) -> list[tuple]:
    def get_reachable_pairs(subgraph: list[Edge]) -> set:
        return {
            (src, dst)
            for src, reachable in shortest_paths(subgraph).items()
            for dst in reachable
            if src != dst
        }

    reachable_pairs = get_reachable_pairs(edges)
    rows = []
    for node in players(edges):
        other_pairs = {pair for pair in reachable_pairs if node not in pair}
        rows.append(
            (
                node,
                len(other_pairs),
                len(
                    other_pairs
                    - get_reachable_pairs(
                        [edge for edge in edges if node not in edge[:2]]
                    )
                ),
            )
        )
    return rows


def playmaker_distances(edges: list[Edge]) -> list[tuple]:
    links = merge_parallel_edges(remove_self_loops(edges))
    if not links:
        return []
    playmaker = min(
        players(links),
        key=lambda node: (-sum(w for src, _, w in links if src == node), node),
    )
    distances = {playmaker: 0.0}
    for _ in players(links):
        for src, dst, weight in links:
            if src in distances:
                distances[dst] = min(
                    distances.get(dst, float("inf")), distances[src] + 1 / weight
                )
    reachable = shortest_paths(links)[playmaker]
    return [
        (node, playmaker, distances.get(node), reachable.get(node, [None])[0])
        for node in players(links)
    ]


def build_undirected_adjacency(edges: list[Edge]) -> dict[str, set[str]]:
    adjacency = {node: set() for node in players(edges)}
    for edge in remove_self_loops(edges):
        for node, neighbor in permutations(edge[:2]):
            adjacency[node].add(neighbor)
    return adjacency


def count_triangles(edges: list[Edge]) -> list[tuple]:
    adjacency = build_undirected_adjacency(edges)
    rows = []
    for node, neighbors in adjacency.items():
        is_triangle = [v in adjacency[u] for u, v in combinations(neighbors, 2)]
        rows.append(
            (
                node,
                len(neighbors),
                sum(is_triangle),
                sum(is_triangle) / max(len(is_triangle), 1),
            )
        )
    return rows


def core_numbers(edges: list[Edge]) -> dict[str, int]:
    adjacency, cores, k = build_undirected_adjacency(edges), {}, 0
    while remaining := adjacency.keys() - cores.keys():
        low_degree_nodes = [
            node for node in remaining if len(adjacency[node] & remaining) <= k
        ]
        cores |= dict.fromkeys(low_degree_nodes, k)
        k += not low_degree_nodes
    return cores


def circulation_groups(edges: list[Edge]) -> list[tuple]:
    paths = shortest_paths(edges)
    components = {
        node: [target for target in paths[node] if node in paths[target]]
        for node in paths
    }
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def weakly_connected_components(edges: list[Edge]) -> dict[str, str]:
    return {
        node: min(reachable)
        for node, reachable in shortest_paths(
            edges + [(v, u, w) for u, v, w in edges]
        ).items()
    }


def modularity(edges: list[Edge], communities: dict[str, object]) -> float:
    edges, volume = remove_self_loops(edges), Counter()
    for src, dst, weight in edges:
        volume[communities[src]] += weight
        volume[communities[dst]] += weight
    internal_weight = 2 * sum(
        weight for src, dst, weight in edges if communities[src] == communities[dst]
    )
    return float(
        Fraction(internal_weight, volume.total())
        - sum(Fraction(v, volume.total()) ** 2 for v in volume.values())
    )
