"""Topic modelling on the words of page titles.

Titles are too short to fit a per-title topic mixture, so each is assumed to come from one topic
(a mixture of unigrams; Nigam et al., 2000). The model is a table of expected counts with one row
per word and one column per topic, fitted by expectation-maximisation (EM). Titles are partitioned
into blocks, and each word's row is owned by one of the blocks that use it. Each iteration sends the
row to the other blocks and sums their titles' topic posteriors back at the owner. Only per-topic
totals are collected to the driver.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    broadcast,
    collect_set,
    explode,
    expr,
    sort_array,
)

from linemill.errors import ConvergenceError
from linemill.operators.blocks import (
    SAVE_EVERY,
    in_blocks,
    pack,
    ship_with_tasks,
    split_by,
    sum_by,
    unpack,
)
from linemill.operators.graph.iteration import get_iteration_partitions
from linemill.operators.ranking import top_per_group
from linemill.operators.titles import page_titles
from linemill.operators.words import Tokenizer
from linemill.sinks.workspace import Workspace

ship_with_tasks(__name__)

# A term with this many topics uses about as much task memory as one graph link.
_TOPICS_PER_LINK = 12

# Smoothing pseudocount per word, split across topics in proportion to their size. It avoids zero
# probabilities and stops a word that occurs once from locking its title into its initial topic.
_PRIOR_USES = 6.0

# Target lift for a top word: its frequency in the topic relative to its frequency in all titles.
_LEADING_LIFT = 3.0

# Sentinel token added to every title, so its row counts titles. Real words never contain a newline.
_TITLE_TOKEN = "\n"
_IS_TITLE = r"word = '\n'"


def title_topics(
    titles: DataFrame,
    tokenizer: Tokenizer,
    topics: int = 24,
    num_top_words: int = 8,
    tolerance: float = 0.001,
    max_passes: int = 1000,
    seed: int = 1,
) -> DataFrame:
    """Return ``page, topic, probability, topic_words`` for every page with a title.

    There is no minimum word frequency. EM stops once the relative change in log-likelihood is
    within ``tolerance``, and raises ``ConvergenceError`` if that takes more than ``max_passes``
    iterations. A title with no words gets the most common topic, with that topic's share of all
    titles as its probability.
    """
    if topics < 2:
        raise ValueError(f"topics must be at least 2, but is {topics}")
    workspace = Workspace(titles.sparkSession, "topics")
    names = [f"topic_{topic}" for topic in range(topics)]
    words = array_append(
        array_remove(array_distinct(tokenizer.tokens("title")), ""), _TITLE_TOKEN
    )
    terms = page_titles(titles).select("page", explode(words).alias("word"))
    terms, metrics = workspace.save_measured(
        tokenizer.drop_stop_words(terms), terms=F.count("*")
    )
    num_blocks = get_iteration_partitions(
        workspace.spark, metrics["terms"] * math.ceil(topics / _TOPICS_PER_LINK)
    )
    terms_with_block = terms.withColumn(
        "block", expr(f"int(pmod(xxhash64(page), {num_blocks}))")
    )
    initial_counts = _init_random_counts(terms_with_block, names, seed)

    with in_blocks(num_blocks, workspace) as blocks:
        word_blocks = blocks.deal("words", initial_counts)
        routing = blocks.keep(
            partial(_build_routing_table, count=num_blocks), word_blocks
        )
        word_messages = blocks.post(_pack_routed_words, routing)
        term_blocks = blocks.keep(
            _index_term_block, blocks.deal("terms", terms_with_block), word_messages
        )
        model = blocks.keep(partial(_init_model_block, names=names), word_blocks)
        totals, log_likelihood = _aggregate_totals(model), -math.inf
        for iteration in range(max_passes):
            if iteration and iteration % SAVE_EVERY == 0:
                model = blocks.save(model)
            count_messages = blocks.post(_send_word_counts, routing, model)
            expected = blocks.keep(
                partial(_compute_expected_counts, totals=totals),
                term_blocks,
                routing,
                model,
                count_messages,
            )
            update_messages = blocks.post(_send_expected_counts, expected)
            model = blocks.keep(
                partial(_merge_expected_counts, topics=topics),
                routing,
                expected,
                update_messages,
            )
            totals = _aggregate_totals(model)
            blocks.release(routing, term_blocks, model)
            delta, log_likelihood = (
                abs(totals["likelihood"] - log_likelihood),
                totals["likelihood"],
            )
            if delta <= tolerance * max(1, abs(log_likelihood)):
                break
        else:
            raise ConvergenceError(
                f"the likelihood is still changing after {max_passes} passes"
            )
        schema = terms.selectExpr("page", "0 AS topic", "0D AS probability").schema
        count_messages = blocks.post(_send_word_counts, routing, model)
        assignments = blocks.rows(
            partial(_assign_topics, totals=totals),
            schema,
            term_blocks,
            routing,
            model,
            count_messages,
        )
        counts = blocks.rows(
            lambda block: pa.table(
                [block["words"], *block["counts"]], ["word", *names]
            ),
            initial_counts.select("word", *names).schema,
            routing,
            model,
        )
    workspace.discard(terms)
    top_words = broadcast(_get_top_topic_words(counts, totals, names, num_top_words))
    return assignments.join(top_words, "topic", "left").selectExpr(
        *assignments.columns, "coalesce(topic_words, array()) AS topic_words"
    )


def _init_random_counts(terms: DataFrame, names: Sequence[str], seed: int) -> DataFrame:
    """Initialise topic counts by weighting each word's count by two hash-based exponential draws.

    ``blocks`` lists the blocks that use the word, and ``block`` is the one chosen to own it.
    """

    def draw_log_sample(name: str, draw_index: int) -> str:
        return f"ln(shiftrightunsigned(xxhash64(word, {seed}, '{name}', {draw_index}), 11) + 1)"

    weights = {
        n: f"{106 * math.log(2)}D - {draw_log_sample(n, 0)} - {draw_log_sample(n, 1)}"
        for n in names
    }
    counts = (
        f"count * if({_IS_TITLE}, 2, {weights[n]}) / {2 * len(names)} AS {n}"
        for n in names
    )
    return (
        terms.groupBy("word")
        .agg(
            F.count("*").alias("count"),
            sort_array(collect_set("block")).alias("blocks"),
        )
        .withColumn("block", expr("blocks[int(pmod(xxhash64(word), size(blocks)))]"))
        .selectExpr("word", "blocks", "block", *counts)
    )


def _build_routing_table(block: dict, count: int) -> dict:
    """Return the words a block owns and, per destination block, the indices of those it uses.

    Sorting keeps the word indices deterministic if the block is recomputed.
    """
    words = block["words"].select(["word", "blocks"]).sort_by("word")
    dest_blocks = words["blocks"].combine_chunks()
    word_indices = pc.list_parent_indices(dest_blocks).to_numpy()
    routes = split_by(dest_blocks.flatten().to_numpy(), count)
    return {
        "words": words["word"],
        "routes": {dest: word_indices[indices] for dest, indices in routes.items()},
    }


def _pack_routed_words(block: dict) -> dict:
    words = pa.table({"word": block["words"]})
    return {dest: pack(words.take(route)) for dest, route in block["routes"].items()}


def _index_term_block(block: dict) -> dict:
    """Assign local indices to a block's pages and words, with words in the order received."""
    terms = block["terms"]
    words_by_owner = {owner: unpack(words) for owner, words in block["inbox"].items()}
    words = pa.concat_tables([terms.select(["word"])[:0], *words_by_owner.values()])[
        "word"
    ]
    pages = pc.unique(terms["page"]).sort()
    page_indices = pc.index_in(terms["page"], pages).to_numpy()
    word_indices = pc.index_in(terms["word"], words.combine_chunks()).to_numpy()
    order = np.lexsort((word_indices, page_indices))
    return {
        "pages": pages,
        "page": page_indices[order],
        "word": word_indices[order],
        "is_title": pc.equal(words, _TITLE_TOKEN).to_numpy(),
        "lenders": {owner: len(words) for owner, words in words_by_owner.items()},
    }


def _init_model_block(block: dict, names: Sequence[str]) -> dict:
    words = block["words"].sort_by("word")
    return _build_model_block(
        words["word"], np.stack([words[name].to_numpy() for name in names]), 0.0
    )


def _build_model_block(
    words: pa.ChunkedArray, counts: np.ndarray, log_likelihood: float
) -> dict:
    """Return a block's topic-by-word ``counts`` and its partial ``totals``."""
    is_title = pc.equal(words, _TITLE_TOKEN).to_numpy()
    totals = {
        "titles": counts.sum(axis=1, where=is_title),
        "words": counts.sum(axis=1, where=~is_title),
        "vocabulary": np.count_nonzero(~is_title),
        "likelihood": log_likelihood,
    }
    return {"counts": counts, "totals": totals}


def _aggregate_totals(model: RDD) -> dict:
    """Sum the totals of all blocks, clamping each topic's ``titles`` and ``words`` above zero."""
    block_totals = model.map(lambda block: block[1]["totals"]).collect()
    totals = {
        name: np.sum([part[name] for part in block_totals], axis=0)
        for name in block_totals[0]
    }
    totals |= {name: np.maximum(totals[name], 1e-9) for name in ("titles", "words")}
    return {name: total.tolist() for name, total in totals.items()}


def _send_word_counts(block: dict) -> dict:
    routes = block["routes"].items()
    return {
        dest: block["counts"][:, route]
        for dest, route in routes
        if dest != block["number"]
    }


def _compute_topic_posteriors(block: dict, totals: dict) -> tuple[np.ndarray, float]:
    """Return the topic posteriors of a block's pages and the log-likelihood of their titles."""
    counts = block["counts"]
    local_route = block["routes"].get(block["number"], [])
    counts_by_owner = block["inbox"] | {block["number"]: counts[:, local_route]}
    word_probs = np.hstack(
        [counts[:, :0], *(counts_by_owner[owner] for owner in block["lenders"])]
    )
    total_words = sum(totals["words"])
    word_probs *= total_words / np.c_[totals["words"]]
    word_probs += _PRIOR_USES
    word_probs /= total_words + _PRIOR_USES * totals["vocabulary"]
    word_probs[:, block["is_title"]] = np.c_[totals["titles"]] / sum(totals["titles"])
    posteriors = sum_by(
        block["page"],
        np.log(word_probs, out=word_probs),
        block["word"],
        len(block["pages"]),
    )
    max_log_prob = posteriors.max(axis=0)
    posteriors -= max_log_prob
    sum_exp = np.exp(posteriors, out=posteriors).sum(axis=0)
    posteriors /= sum_exp
    return posteriors, (max_log_prob + np.log(sum_exp)).sum()


def _compute_expected_counts(block: dict, totals: dict) -> dict:
    """Compute the expected word counts from a block's titles (E-step), grouped by owner block."""
    posteriors, log_likelihood = _compute_topic_posteriors(block, totals)
    expected = sum_by(block["word"], posteriors, block["page"], len(block["is_title"]))
    parts = np.split(
        expected, np.cumsum(list(block["lenders"].values()), dtype=np.int64), axis=1
    )
    return {
        "expected": dict(zip(block["lenders"], parts)),
        "likelihood": log_likelihood,
    }


def _send_expected_counts(block: dict) -> dict:
    return {
        owner: counts
        for owner, counts in block["expected"].items()
        if owner != block["number"]
    }


def _merge_expected_counts(block: dict, topics: int) -> dict:
    counts = np.zeros((topics, len(block["words"])))
    for sender, route in block["routes"].items():
        counts[:, route] += block["expected" if sender == block["number"] else "inbox"][
            sender
        ]
    return _build_model_block(block["words"], counts, block["likelihood"])


def _assign_topics(block: dict, totals: dict) -> pa.Table:
    posteriors, _ = _compute_topic_posteriors(block, totals)
    assignments = {
        "topic": posteriors.argmax(axis=0),
        "probability": posteriors.max(axis=0),
    }
    return pa.table({"page": block["pages"], **assignments})


def _word_probability(count: str, denominator: float, totals: dict) -> str:
    """Return SQL for a word's smoothed probability, given its ``count`` in one topic or overall."""
    total_words = sum(totals["words"])
    smoothed_total = total_words + _PRIOR_USES * totals["vocabulary"]
    return f"(({count}) * {total_words / denominator}D + {_PRIOR_USES}D) / {smoothed_total}D"


def _get_top_topic_words(
    counts: DataFrame, totals: dict, names: Sequence[str], n: int
) -> DataFrame:
    """Return each topic's ``n`` most distinctive words, ranked by in-topic frequency and lift."""
    topic_probs = (
        _word_probability(*topic, totals) for topic in zip(names, totals["words"])
    )
    overall_prob = _word_probability(" + ".join(names), sum(totals["words"]), totals)
    lift = min(_LEADING_LIFT, len(names) / 2)
    scored = (
        counts.filter(f"NOT {_IS_TITLE}")
        .selectExpr(
            "word",
            f"{overall_prob} AS overall",
            f"array({', '.join(topic_probs)}) AS shares",
        )
        .selectExpr("word", "overall", "posexplode(shares) AS (topic, inside)")
        .selectExpr(
            "topic", "word", f"inside * ln({lift}D * overall / inside) AS dullness"
        )
    )
    return (
        top_per_group(scored, ["topic"], ["dullness", "word"], n)
        .groupBy("topic")
        .agg(expr("sort_array(collect_list(struct(place, word))).word AS topic_words"))
    )
