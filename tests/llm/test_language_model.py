import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark import SparkContext, SparkFiles

from cashloom.llm import queries
from cashloom.llm.language_model import fit_language_model, score_documents
from cashloom.llm.ngram_tables import (
    BEGIN,
    UNKNOWN,
    ShardLayout,
    MappedTables,
    write_vocabulary_shard,
)
from cashloom.sources import task_files
from cashloom.sources.filesystem import Folder
from tests.llm.support import (
    read_column_by_id,
    make_documents_df,
    plain_words,
    generate_words,
    add_conflicting_columns,
)
from tests.support.tables import rows

START, END = " start", " end"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for n in range(order - 1, 0, -1):
            counts[n] = Counter()
            for ngram, count in counts[n + 1].items():
                counts[n][ngram[1:]] += count if ngram[1] == START else 1
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n, table in counts.items():
            for ngram, count in table.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(table.values())
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            self.discounts[n] = [
                0,
                *(
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    for k in (1, 2, 3)
                ),
            ]

    def grams(self, text: str) -> list[tuple]:
        tokens = [START] * (self.order - 1) + plain_words(text) + [END]
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        next_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return self.probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in next_counts.values())
        discounted_count = count - discounts[min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            next_counts.values()
        )

    def score(self, text: str) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(1, 10**6), (3, 10**6), (3, 1500), (4, 5000)]
)
def test_scores_match_reference_model(spark, tmp_path, order, shard_tokens):
    train_texts = [
        " ".join(generate_words(n, n % 60, 2000 if n % 2 else 30)) for n in range(500)
    ]
    texts = [
        *train_texts[:20],
        *(" ".join(generate_words(-n, 30, 9000)) for n in range(600, 620)),
    ]
    corpus = make_documents_df(spark, train_texts)
    model = fit_language_model(corpus, str(tmp_path / "a model"), order, shard_tokens)
    scores = rows(
        score_documents(make_documents_df(spark, texts), model), "doc_id", "score"
    )
    reference = ReferenceKneserNey(train_texts, order)
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )


def test_probabilities_sum_to_one_for_each_context(spark, tmp_path):
    corpus = make_documents_df(
        spark, [" ".join(generate_words(n, 20, 60)) for n in range(50)]
    )
    model = fit_language_model(corpus, str(tmp_path / "model"))
    word_ids = [UNKNOWN, *range(2, 2 + model.words)]
    for context in ([BEGIN, BEGIN], [BEGIN, 2], [2, 3], [UNKNOWN, 2], [40, UNKNOWN]):
        ngrams = np.array([[*context, word_id] for word_id in word_ids], np.uint32).T
        assert model.probabilities(
            MappedTables(model.layout), ngrams
        ).sum() == pytest.approx(1)


@pytest.fixture
def unmounted_folder(spark, tmp_path, monkeypatch):
    """Yield tmp_path under a URI scheme that, like an object store, cannot be memory-mapped."""

    def connect(uri: str) -> tuple[fs.FileSystem, str]:
        return fs.LocalFileSystem(), uri.partition(":")[2]

    # Arrow doesn't support Hadoop's ViewFs, so point the writer tasks at the local filesystem.
    monkeypatch.setattr(task_files, "_connect", connect)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    mount_key = "fs.viewfs.mounttable.default.linkFallback"
    hadoop_conf.set(mount_key, "file:///")
    yield f"viewfs://{tmp_path}"
    hadoop_conf.unset(mount_key)


@pytest.mark.parametrize("learned", [50, 0])
def test_scores_match_on_mounted_and_unmounted_storage(
    spark, tmp_path, unmounted_folder, learned
):
    docs = make_documents_df(
        spark, [" ".join(generate_words(n, 20, 60)) for n in range(60)]
    )
    mounted_scores, unmounted_scores = (
        rows(
            score_documents(
                docs, fit_language_model(docs.filter(docs.doc_id < learned), folder)
            )
        )
        for folder in (f"{tmp_path}/mounted", f"{unmounted_folder}/model")
    )
    assert unmounted_scores == mounted_scores


def test_task_caches_only_required_shards(
    spark, tmp_path, unmounted_folder, monkeypatch
):
    cache_dir = tmp_path / "cache"
    monkeypatch.delattr(SparkContext, "addFile")
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(cache_dir))
    layout = ShardLayout(Folder(spark, f"{unmounted_folder}/model").uri, 2)
    hashes = np.arange(3, dtype=np.uint64) << np.uint64(62)
    for shard in (0, 1):
        write_vocabulary_shard(layout, shard, hashes[[shard]], np.array([7]))
    with pytest.raises(FileNotFoundError, match="cannot see the model"):
        MappedTables(layout).words(hashes)

    layout.publish(spark, layout.table())
    assert MappedTables(layout).words(hashes[1:])[1].tolist() == [7, 0]
    assert sorted(path.name for path in cache_dir.rglob("*.npy")) == [
        "1.keys.npy",
        "1.values.npy",
    ]

    write_vocabulary_shard(layout, 1, hashes[[1]], np.array([9]))
    assert MappedTables(layout).words(hashes[[1]])[1].tolist() == [7]
    assert MappedTables(ShardLayout(layout.folder, 2)).words(hashes[[1]])[
        1
    ].tolist() == [9]


def test_inaccessible_model_raises_instead_of_reading_as_empty(tmp_path):
    with pytest.raises(FileNotFoundError, match="cannot see the model"):
        MappedTables(ShardLayout(f"file:{tmp_path}", 0)).words(np.ones(1, np.uint64))


def test_handles_edge_case_rows(spark, tmp_path):
    input_rows = [(None, None), (1, ""), (2, "A\ta"), (2, "A\ta"), (3, "a " * 300_000)]
    docs = add_conflicting_columns(make_documents_df(spark, input_rows))
    model = fit_language_model(docs, str(tmp_path / "model"))
    scored = rows(score_documents(docs, model), "doc_id", "n_tokens", "perplexity")
    assert [row[:2] for row in scored] == [
        (None, 1),
        (1, 1),
        (2, 3),
        (2, 3),
        (3, 300_001),
    ]
    assert scored[-1][2] == pytest.approx(1, abs=0.01)
    with pytest.raises(FileExistsError):
        fit_language_model(docs, str(tmp_path / "model"))

    empty_model = fit_language_model(
        make_documents_df(spark, []), str(tmp_path / "empty")
    )
    assert set(rows(score_documents(docs, empty_model), "n_known", "score")) == {
        (0, 0.0)
    }
    assert score_documents(make_documents_df(spark, []), empty_model).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    folder = sample_data / "sf0.01"
    texts = read_column_by_id(folder, "documents", "text")
    tokens = {doc_id: [*plain_words(text), END] for doc_id, text in texts.items()}
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    actual = queries.language_model_scores(spark, str(folder)).collect()
    assert len(actual) == len(texts)
    for row in actual:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        baseline_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(baseline_score)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
