"""Fine-tune a neural encoder on relevance judgments, with a checkpoint after every step."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shardloom.encoders import EncoderSpec
from shardloom.encoders.gradients import TrainableEncoder
from shardloom.encoders.onnx_graph import OnnxGraph
from shardloom.encoders.pretrained import find_onnx_graph
from shardloom.functions.vectors import inner_product
from shardloom.operators.embedding import embed
from shardloom.operators.models import finetuning
from shardloom.operators.models.finetuning import Adam
from shardloom.operators.models.ranker import agreement
from shardloom.operators.skew import lookup
from shardloom.plans.train_encoder import judged_pairs
from shardloom.runtime import storage
from shardloom.runtime.storage import Location
from shardloom.runtime.workspace import checkpoint, stored

# Each task receives a copy of the model and returns a gradient twice that size.
MAX_MODEL_BYTES = 480 << 20


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters.

    The number of pairs per step grows with the dataset, so raise ``steps_per_epoch`` for large
    tables. ``rate`` is a relative learning rate: a step changes each weight by up to roughly that
    fraction of its tensor's RMS. The loss divides inner products by ``temperature``: use the square
    root of the embedding dimension, or about 0.05 for unit-length vectors.
    """

    steps_per_epoch: int = 4
    batch_pairs: int = 32
    rate: float = 0.02
    temperature: float = 8.0

    def __post_init__(self) -> None:
        if self.steps_per_epoch < 1 or self.batch_pairs < 2:
            raise ValueError("an epoch needs a step, and a batch two pairs")
        if self.rate <= 0 or self.temperature <= 0:
            raise ValueError("rate and temperature must be positive")


def finetune_encoder(
    judgments: DataFrame,
    queries: DataFrame,
    docs: DataFrame,
    base: EncoderSpec,
    model_dir: Location,
    model_name: str,
    epochs: int = 2,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Fine-tune all weights of the ONNX model ``base`` and save the result as ``model_name``.

    Each epoch uses every graded pair whose query and document exist, except that queries in fold
    0 are held out. Training resumes from ``{model_name}_checkpoint.parquet`` if present, and fails
    if that checkpoint used a different base model or schedule.

    Returns each pair's grade, held_out flag, and inner products under the base model (base_score)
    and the fine-tuned model (score). Both models' ranking agreement on the held-out pairs is
    written to ``{model_name}_held_out.json``, along with the loss of every step.
    """
    folder = storage.join(model_dir, model_name)
    graph = _load_trainable_graph(base, folder)
    training = _TrainingState(f"{folder}_checkpoint.parquet", base, graph, schedule)
    pairs = judged_pairs(judgments, queries, docs)
    if training.epoch < epochs:
        tokenized = finetuning.with_token_ids(
            pairs.filter("NOT held_out"), queries, docs, base
        )
        with stored(tokenized) as examples:
            while training.epoch < epochs:
                training.finish_epoch(examples)
    _publish_model(base, folder, graph.file_with(training.state.weights))

    tuned = replace(base, model_name=model_name, model_dir=model_dir)
    scored = checkpoint(
        _score_pairs(pairs, queries, docs, base_score=base, score=tuned)
    )
    report = agreement(scored.filter("held_out"), "score", "base_score")
    storage.write_json(
        f"{folder}_held_out.json", {"agreement": report, "losses": training.losses}
    )
    return scored


class _TrainingState:
    """Optimizer state and loss history, checkpointed to one file that each step overwrites."""

    def __init__(
        self, file: str, base: EncoderSpec, graph: OnnxGraph, schedule: TrainingSchedule
    ) -> None:
        self._file = file
        self._graph = graph
        self._schedule = schedule
        self._settings = {"base": base.label, **asdict(schedule)}
        self._pooling = base.load().first_token, base.load().normalize
        self.state = Adam.start(graph.flat_weights())
        self.losses = []
        if storage.stat(file):
            table = storage.read_parquet(file)
            run_metadata = json.loads(table.schema.metadata[b"run"])
            if run_metadata["settings"] != self._settings:
                raise ValueError(f"{file} was started with {run_metadata['settings']}")
            self.state = Adam(*(column.to_numpy() for column in table.columns))
            self.losses = run_metadata["losses"]

    @property
    def epoch(self) -> int:
        return len(self.losses) // self._schedule.steps_per_epoch

    def finish_epoch(self, examples: DataFrame) -> None:
        n_steps = self._schedule.steps_per_epoch
        batch_pairs = self._schedule.batch_pairs
        epoch_batches = finetuning.build_training_batches(
            examples, self.epoch, n_steps, batch_pairs
        )
        with stored(epoch_batches, "step") as batches:
            for step in range(len(self.losses) % n_steps, n_steps):
                self._take_step(batches.filter(col("step") == step))

    def _take_step(self, batches: DataFrame) -> None:
        model = self._graph.file_with(self.state.weights)
        temperature = self._schedule.temperature
        gradient, loss = finetuning.mean_gradient(
            batches, model, *self._pooling, temperature
        )
        self.losses.append(loss)
        if loss is not None:
            learning_rates = self._schedule.rate * finetuning.compute_tensor_rms(
                self._graph
            )
            n_updates = len(self.losses) - self.losses.count(None)
            self.state = self.state.after(gradient, learning_rates, n_updates)
        run_metadata = json.dumps({"settings": self._settings, "losses": self.losses})
        storage.write_parquet(
            self._file, pa.table(vars(self.state), metadata={"run": run_metadata})
        )


def _load_trainable_graph(base: EncoderSpec, target_dir: str) -> OnnxGraph:
    """Load the base model's graph, failing fast if it is untrainable or would be overwritten."""
    source_dir = base.model_dir and storage.join(base.model_dir, base.model_name)
    graph_path = source_dir and find_onnx_graph(source_dir)
    if not graph_path or storage.stat(graph_path).n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"the base must be an ONNX model of at most {MAX_MODEL_BYTES} bytes"
        )
    if storage.is_same_location(source_dir, target_dir):
        raise ValueError("the tuned model needs a folder other than that of its base")
    graph = OnnxGraph(storage.read_bytes(graph_path))
    TrainableEncoder.check(graph)
    return graph


def _publish_model(base: EncoderSpec, folder: str, model: bytes) -> None:
    """Write the model to ``folder`` with a copy of the base model's tokenizer and config.

    The graph is written last because its presence marks the folder as a loadable model.
    """
    source_dir = storage.join(base.model_dir, base.model_name)
    for entry in storage.list_directory(source_dir, recursive=True):
        if entry.name.endswith(".json") and not entry.is_dir:
            content = storage.read_bytes(storage.join(source_dir, entry.name))
            storage.write_bytes(storage.join(folder, entry.name), content)
    storage.write_bytes(storage.join(folder, "model.onnx"), model)


def _score_pairs(
    pairs: DataFrame, queries: DataFrame, docs: DataFrame, **specs: EncoderSpec
) -> DataFrame:
    """Return the pairs with one inner-product score column per named encoder."""
    query_texts = queries.select("query_id", "query_text")
    doc_texts = docs.select("doc_id", "text").join(
        pairs.select("doc_id").distinct(), "doc_id"
    )
    vectors = []
    for texts, key, text_col in (doc_texts, "doc_id", "text"), (
        query_texts,
        "query_id",
        "query_text",
    ):
        for name, spec in specs.items():
            texts = embed(texts, spec, text_col).withColumnRenamed(
                "embedding", f"{key}_{name}"
            )
        vectors.append(checkpoint(texts.drop(text_col)))
    joined = lookup(lookup(pairs, vectors[0], ["doc_id"]), vectors[1], ["query_id"])
    scores = [
        inner_product(f"query_id_{name}", f"doc_id_{name}").alias(name)
        for name in specs
    ]
    return joined.select("query_id", "doc_id", "grade", "held_out", *scores)
