"""The shared recurrent volume model: a 2-layer LSTM trained data-parallel on Spark.

Forward and backward passes are written in NumPy (Hochreiter & Schmidhuber 1997; Adam
from Kingma & Ba 2015). Training is full-batch, as one model serves all products: each
epoch broadcasts the weights, every partition of the (cached) window table returns the
sum of its per-row gradients through ``mapInPandas``, and the driver adds those sums and
takes one Adam step. The partition count is capped, so the driver receives at most
``MAX_PARTITIONS`` model-sized vectors per epoch whatever the data size.

Dropout masks derive from the seed, the epoch and each window's key, so a run is
repeatable and independent of partitioning.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.workspace import ship_package

HIDDEN = 64
LAYERS = 2
DROPOUT = 0.3
LOOKBACK = 6
MAX_PARTITIONS = 32

_SHAPES = {
    "wx1": (4 * HIDDEN, 1), "wh1": (4 * HIDDEN, HIDDEN), "b1": (4 * HIDDEN,),
    "wx2": (4 * HIDDEN, HIDDEN), "wh2": (4 * HIDDEN, HIDDEN), "b2": (4 * HIDDEN,),
    "wo": (1, HIDDEN), "bo": (1,),
}
_ORDER = list(_SHAPES)


def init_params(seed: int = 42) -> dict[str, np.ndarray]:
    """Uniform(-1/sqrt(H), 1/sqrt(H)) for the LSTM and the linear head."""
    rng = np.random.default_rng(seed)
    k = 1.0 / np.sqrt(HIDDEN)
    return {n: rng.uniform(-k, k, size=s) for n, s in _SHAPES.items()}


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[n].ravel() for n in _ORDER])


def unflatten(vec: np.ndarray) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for n in _ORDER:
        size = int(np.prod(_SHAPES[n]))
        out[n] = vec[i:i + size].reshape(_SHAPES[n])
        i += size
    return out


def to_bytes(params: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.save(buf, flatten(params).astype(np.float64))
    return buf.getvalue()


def from_bytes(blob: bytes) -> dict[str, np.ndarray]:
    return unflatten(np.load(io.BytesIO(blob)))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def dropout_masks(keys: np.ndarray, epoch: int, seed: int, steps: int = LOOKBACK, p: float = DROPOUT) -> np.ndarray:
    """Keep-masks (B, T, H) scaled by 1/(1-p), from row keys, epoch and seed."""
    with np.errstate(over="ignore"):
        base = _mix(keys.astype(np.uint64) ^ _mix(np.uint64(seed) * np.uint64(1000003) + np.uint64(epoch)))
        idx = np.arange(steps * HIDDEN, dtype=np.uint64).reshape(1, steps, HIDDEN)
        bits = _mix(base.reshape(-1, 1, 1) + idx * np.uint64(0x9E3779B97F4A7C15))
    u = (bits >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return (u >= p).astype(np.float64) / (1.0 - p)


def _layer_forward(wx, wh, b, xs):
    B = xs[0].shape[0]
    h = np.zeros((B, HIDDEN))
    c = np.zeros((B, HIDDEN))
    cache, hs = [], []
    for x in xs:
        z = x @ wx.T + h @ wh.T + b
        i = _sigmoid(z[:, :HIDDEN])
        f = _sigmoid(z[:, HIDDEN:2 * HIDDEN])
        g = np.tanh(z[:, 2 * HIDDEN:3 * HIDDEN])
        o = _sigmoid(z[:, 3 * HIDDEN:])
        c_prev, h_prev = c, h
        c = f * c + i * g
        tc = np.tanh(c)
        h = o * tc
        cache.append((x, h_prev, c_prev, i, f, g, o, tc))
        hs.append(h)
    return hs, cache


def _layer_backward(wx, wh, cache, dhs):
    """Gradients of one layer given dL/dh at every step; returns (dwx, dwh, db, dxs)."""
    dwx, dwh, db = np.zeros_like(wx), np.zeros_like(wh), np.zeros(wx.shape[0])
    B = dhs[0].shape[0]
    dh_next = np.zeros((B, HIDDEN))
    dc_next = np.zeros((B, HIDDEN))
    dxs = [None] * len(cache)
    for t in reversed(range(len(cache))):
        x, h_prev, c_prev, i, f, g, o, tc = cache[t]
        dh = dhs[t] + dh_next
        do = dh * tc
        dc = dc_next + dh * o * (1.0 - tc ** 2)
        di, dg, df = dc * g, dc * i, dc * c_prev
        dz = np.concatenate([di * i * (1 - i), df * f * (1 - f), dg * (1 - g ** 2), do * o * (1 - o)], axis=1)
        dwx += dz.T @ x
        dwh += dz.T @ h_prev
        db += dz.sum(axis=0)
        dxs[t] = dz @ wx
        dh_next = dz @ wh
        dc_next = dc * f
    return dwx, dwh, db, dxs


def forward(params: dict[str, np.ndarray], windows: np.ndarray, masks: np.ndarray | None = None):
    """Predictions (B,) for windows (B, T); ``masks`` applies dropout between the layers."""
    xs = [windows[:, t:t + 1] for t in range(windows.shape[1])]
    h1, c1 = _layer_forward(params["wx1"], params["wh1"], params["b1"], xs)
    d = [h * masks[:, t, :] for t, h in enumerate(h1)] if masks is not None else h1
    h2, c2 = _layer_forward(params["wx2"], params["wh2"], params["b2"], d)
    y = h2[-1] @ params["wo"].T + params["bo"]
    return y[:, 0], (h1, c1, d, h2, c2)


def gradient_sum(params: dict[str, np.ndarray], windows: np.ndarray, targets: np.ndarray,
                 masks: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Sum over rows of d(y - target)^2 / d(params), flattened, and the summed squared error."""
    y, (h1, c1, d, h2, c2) = forward(params, windows, masks)
    err = y - targets
    dy = (2.0 * err)[:, None]
    grads = {"wo": dy.T @ h2[-1], "bo": dy.sum(axis=0)}
    T = windows.shape[1]
    dh2 = [np.zeros_like(h2[0]) for _ in range(T)]
    dh2[-1] = dy @ params["wo"]
    grads["wx2"], grads["wh2"], grads["b2"], dd = _layer_backward(params["wx2"], params["wh2"], c2, dh2)
    dh1 = [dd[t] * masks[:, t, :] for t in range(T)] if masks is not None else dd
    grads["wx1"], grads["wh1"], grads["b1"], _ = _layer_backward(params["wx1"], params["wh1"], c1, dh1)
    return flatten(grads), float((err ** 2).sum())


@dataclass
class Adam:
    rate: float
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    t: int = 0

    def step(self, theta: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.m is None:
            self.m, self.v = np.zeros_like(theta), np.zeros_like(theta)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad ** 2
        mh = self.m / (1 - self.beta1 ** self.t)
        vh = self.v / (1 - self.beta2 ** self.t)
        return theta - self.rate * mh / (np.sqrt(vh) + self.eps)


@dataclass
class TrainingLog:
    epochs: int
    rows: int
    losses: list[float] = field(default_factory=list)


def prepare_windows(windows: DataFrame) -> DataFrame:
    """The training table: (key, window, target), capped partitions, cached."""
    keyed = windows.select(
        F.xxhash64("product_id", "target_month").alias("key"), "window", "target"
    )
    n = min(MAX_PARTITIONS, max(1, keyed.rdd.getNumPartitions()))
    return keyed.coalesce(n).persist()


def train(spark: SparkSession, windows: DataFrame, params: dict[str, np.ndarray] | None = None,
          epochs: int = 100, rate: float = 0.001, seed: int = 42, dropout: float = DROPOUT) -> tuple[dict, TrainingLog]:
    """Full-batch Adam on the mean squared error over every window, ``epochs`` Spark jobs.

    ``params`` warm-starts (fine-tuning); the optimizer always starts fresh.
    """
    ship_package(spark)
    table = prepare_windows(windows)
    n = table.count()
    if n == 0:
        table.unpersist()
        raise ValueError("no training windows: every product needs at least ten observed months")
    theta = flatten(params if params is not None else init_params(seed))
    opt = Adam(rate)
    log = TrainingLog(epochs=epochs, rows=n)
    sc = spark.sparkContext
    for epoch in range(epochs):
        bc = sc.broadcast(theta)

        def grads(batches, bc=bc, epoch=epoch):
            p = unflatten(bc.value)
            total = np.zeros_like(bc.value)
            sse, rows = 0.0, 0
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                w = np.stack(pdf["window"].to_numpy()).astype(np.float64)
                tgt = pdf["target"].to_numpy(dtype=np.float64)
                masks = dropout_masks(pdf["key"].to_numpy().astype(np.int64).view(np.uint64), epoch, seed,
                                      w.shape[1], dropout) if dropout > 0 else None
                g, s = gradient_sum(p, w, tgt, masks)
                total += g
                sse += s
                rows += len(pdf)
            yield pd.DataFrame({"grad": [total.astype(np.float64).tobytes()], "sse": [sse], "rows": [rows]})

        parts = table.mapInPandas(grads, "grad binary, sse double, rows long").collect()
        g = np.zeros_like(theta)
        sse = 0.0
        for r in parts:
            g += np.frombuffer(r["grad"], dtype=np.float64)
            sse += r["sse"]
        theta = opt.step(theta, g / n)
        log.losses.append(sse / n)
        bc.unpersist()
    table.unpersist()
    return unflatten(theta), log


def save(spark: SparkSession, params: dict[str, np.ndarray], path: str) -> None:
    """Weights as a one-row Parquet table (about 400 KB)."""
    spark.createDataFrame([(bytearray(to_bytes(params)),)], "weights binary").coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return from_bytes(bytes(spark.read.parquet(path).first()["weights"]))


def rollout(spark: SparkSession, params: dict[str, np.ndarray], seeds_with_months: DataFrame) -> DataFrame:
    """Recursive forecast per product: predict, feed the unrounded scaled value back, slide.

    Input rows: (product_id, seed array<double>, months array<date>, min_quantity,
    max_quantity); output: (product_id, forecast_month, scaled). Batches of products run
    vectorised in NumPy on the executors.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(flatten(params))

    def run(batches):
        p = unflatten(bc.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            win = np.stack(pdf["seed"].to_numpy()).astype(np.float64)
            steps = pdf["months"].map(len).to_numpy()
            horizon = int(steps.max()) if len(steps) else 0
            preds = np.zeros((len(pdf), horizon))
            for h in range(horizon):
                y, _ = forward(p, win)
                preds[:, h] = y
                win = np.concatenate([win[:, 1:], y[:, None]], axis=1)
            rows = []
            for i, (pid, months) in enumerate(zip(pdf["product_id"], pdf["months"])):
                for h, m in enumerate(months):
                    rows.append((pid, m, float(preds[i, h])))
            yield pd.DataFrame(rows, columns=["product_id", "forecast_month", "scaled"])

    return seeds_with_months.select("product_id", "seed", "months").mapInPandas(
        run, "product_id string, forecast_month date, scaled double"
    )
