"""Random dilated convolution kernels for multivariate time series
(Dempster, Petitjean and Webb 2020, "ROCKET").

Kernels are drawn in blocks of ``DRAWN_TOGETHER``, each from a generator seeded by
(seed, block), so a bank does not depend on how work is split, a smaller bank is
a prefix of a larger one, and ten thousand kernels are drawn in milliseconds.
Kernels sharing a length, dilation and padding are applied together as one matrix
product over a batch of series."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

KERNEL_LENGTHS = (7, 9, 11)


DRAWN_TOGETHER = 500


def _draw_block(seed: int, block: int, n_channels: int, series_length: int) -> tuple[np.ndarray, ...]:
    rng, n = np.random.default_rng([seed, block]), DRAWN_TOGETHER
    length = rng.choice(KERNEL_LENGTHS, n)
    n_used = np.clip((2 ** rng.uniform(0, math.log2(n_channels + 1), n)).astype(int), 1, n_channels)
    used = rng.random((n, n_channels)).argsort(axis=1) < n_used[:, None]
    inside = (np.arange(max(KERNEL_LENGTHS)) < length[:, None])[:, None, :]
    w = rng.normal(0.0, 1.0, (n, n_channels, max(KERNEL_LENGTHS))) * inside
    w = (w - w.sum(axis=2, keepdims=True) / length[:, None, None]) * inside * used[:, :, None]
    bias = rng.uniform(-1.0, 1.0, n)
    dilation = (2 ** (rng.random(n) * np.log2((series_length - 1) / (length - 1)))).astype(int)
    padding = np.where(rng.integers(2, size=n) == 1, (length - 1) * dilation // 2, 0)
    return length, dilation, padding, bias, w


def draw_kernels(seed: int, start: int, stop: int, n_channels: int, series_length: int) -> tuple[np.ndarray, ...]:
    """(lengths, dilations, paddings, biases, weights[kernel, channel, place]) of
    kernels ``start`` to ``stop - 1``. Channels that a kernel does not read and
    places beyond its length have zero weights."""
    first = start // DRAWN_TOGETHER
    drawn = [_draw_block(seed, b, n_channels, series_length) for b in range(first, -(-stop // DRAWN_TOGETHER))]
    part = slice(start - first * DRAWN_TOGETHER, stop - first * DRAWN_TOGETHER)
    return tuple(np.concatenate(arrays)[part] for arrays in zip(*drawn))


class KernelBank:
    """Kernels ``start`` to ``stop - 1`` of the bank drawn from ``seed``."""

    def __init__(self, seed: int, start: int, stop: int, n_channels: int, series_length: int):
        self.start, self.stop = start, stop
        self.n_channels, self.series_length = n_channels, series_length
        self._group(*draw_kernels(seed, start, stop, n_channels, series_length))

    @classmethod
    def given(cls, lengths: np.ndarray, dilations: np.ndarray, padded: np.ndarray, bias: np.ndarray,
              weights: np.ndarray, series_length: int) -> "KernelBank":
        """A bank of kernels that are known, with ``weights[kernel, channel, place]``
        zero beyond a kernel's length. Padded ones keep the length of the series."""
        bank = cls.__new__(cls)
        bank.start, bank.stop, bank.n_channels, bank.series_length = 0, len(lengths), weights.shape[1], series_length
        bank._group(lengths, dilations, np.where(padded, (lengths - 1) * dilations // 2, 0), bias, weights)
        return bank

    def _group(self, lengths, dilations, paddings, bias, w) -> None:
        shapes, group = np.unique(np.stack([lengths, dilations, paddings], axis=1), axis=0, return_inverse=True)
        self.groups = []
        for k, (length, dilation, padding) in enumerate(shapes.tolist()):
            idx = np.flatnonzero(group == k)
            mat = np.ascontiguousarray(w[idx, :, :length].reshape(len(idx), -1).T)  # (C*length, G)
            self.groups.append((length, dilation, padding, idx, bias[idx], mat))

    @property
    def size(self) -> int:
        return self.stop - self.start

    def transform(self, x: np.ndarray, batch: int = 64) -> np.ndarray:
        """Features of series ``x`` (n, channels, length), in its precision: for
        each kernel the share of positive outputs and the maximum output,
        interleaved. All kernels of one shape share one set of windows, so a
        large bank costs little more windowing than a small one."""
        out = np.empty((len(x), self.size, 2), x.dtype)
        for b0 in range(0, len(x), batch):
            xb = x[b0:b0 + batch]
            padded = {}
            for length, dilation, padding, idx, bias, mat in self.groups:
                if padding not in padded:
                    padded[padding] = np.pad(xb, ((0, 0), (0, 0), (padding, padding)))
                xp = padded[padding]
                n, channels, width = xp.shape
                out_len = width - (length - 1) * dilation
                across, down, along = xp.strides
                windows = np.lib.stride_tricks.as_strided(
                    xp, (n, out_len, channels, length), (across, along, down, along * dilation), writeable=False)
                conv = (windows.reshape(n * out_len, -1) @ mat.astype(x.dtype)).reshape(n, out_len, -1)
                out[b0:b0 + batch, idx, 0] = np.count_nonzero(conv > -bias.astype(x.dtype), axis=1) / out_len
                out[b0:b0 + batch, idx, 1] = conv.max(axis=1) + bias
        return out.reshape(len(x), -1)


@lru_cache(maxsize=64)
def cached_bank(seed: int, start: int, stop: int, n_channels: int, series_length: int) -> KernelBank:
    """Banks are rebuilt from their seed on each executor and kept per Python
    worker, so only the seed travels with the task."""
    return KernelBank(seed, start, stop, n_channels, series_length)


def normalise_series(x: np.ndarray) -> np.ndarray:
    """Each channel of each series to mean 0 and standard deviation 1."""
    mu = x.mean(axis=2, keepdims=True)
    sd = x.std(axis=2, keepdims=True)
    return (x - mu) / (sd + 1e-8)


def blocks(n_kernels: int, block_size: int) -> list[tuple[int, int]]:
    """Kernel ranges of at most ``block_size``."""
    return [(start, min(start + block_size, n_kernels)) for start in range(0, n_kernels, block_size)]
