"""Measure how well a dictionary of sample text predicts other text, using its zstandard-compressed size."""

from collections.abc import Iterable

import zstandard

# zstandard leaves short inputs uncompressed unless the savings are large enough. This padding ensures they are.
_TAIL_PADDING = bytes(32)


class WindowCompressor:
    """Compresses short windows independently using a shared raw-content dictionary."""

    def __init__(self, content: bytes, min_match: int):
        size_log = max(len(content).bit_length(), 12)
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=size_log + 1,
            hash_log=size_log,
            chain_log=size_log,
            search_log=3,
            min_match=min_match,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        self._compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        self._overhead = len(self._compress(_TAIL_PADDING))

    def of(self, windows: Iterable[bytes]) -> list[int]:
        """Return each window's compressed size in bytes, excluding the fixed frame overhead."""
        return [
            len(self._compress(window + _TAIL_PADDING)) - self._overhead
            for window in windows
        ]
