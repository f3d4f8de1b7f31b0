"""Model interface and configuration for text generation."""

from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class GenerationSettings:
    """Sampling settings passed to the model."""

    temperature: float = 0.5
    top_k: int = 40
    top_p: float = 0.5
    max_output_tokens: int = 1024


# Takes a prompt and a system prompt, which may be empty, and returns the response. Raises if the call fails.
Model = Callable[[str, str], str]


@dataclass(frozen=True)
class ModelService:
    """A model and its execution settings.

    name: identifies this model's responses in the cache.
    connect: client factory, called once per task, so it must be picklable.
    edition: cache version. Responses are reused only within an edition; set a new one to regenerate everything.
    tasks: number of tasks sharing the calls, and so the maximum concurrency; defaults to one per cluster core.
    calls_per_commit: approximate number of responses per commit, which bounds the work lost on interruption.
    """

    name: str
    connect: Callable[[GenerationSettings], Model]
    settings: GenerationSettings = GenerationSettings()
    edition: str = "1"
    tasks: int | None = None
    calls_per_commit: int = 1_000_000
