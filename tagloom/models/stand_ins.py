"""Offline stub models for dry runs. They return a digest of their input, so an incorrect prompt is easy to detect."""

import hashlib
from functools import partial

from tagloom.models.service import GenerationSettings, Model, ModelService

MAX_PROMPT_LENGTH = 2000


def _digest(prompt: str, text: str, algorithm: str = "md5") -> str:
    if len(prompt) > MAX_PROMPT_LENGTH:
        raise ValueError(
            f"The prompt has {len(prompt)} characters; the limit is {MAX_PROMPT_LENGTH}."
        )
    return hashlib.new(algorithm, text.encode(), usedforsecurity=False).hexdigest()


def prompt_digest(settings: GenerationSettings) -> Model:
    """Create a stub that returns the MD5 digest of the prompt, padded with whitespace to mimic real responses."""
    return (
        lambda prompt, system_prompt: f" \n{_digest(prompt, prompt)}\N{IDEOGRAPHIC SPACE}\n"
    )


def request_digest(settings: GenerationSettings, algorithm: str = "md5") -> Model:
    """Create a stub that returns the digest of the system prompt and the prompt, joined by a newline."""
    return lambda prompt, system_prompt: _digest(
        prompt, f"{system_prompt}\n{prompt}", algorithm
    )


COPY_STUB_MODEL = ModelService("prompt digest", prompt_digest)
REQUEST_STUB_MODEL = ModelService("first", request_digest)
SECOND_REQUEST_STUB_MODEL = ModelService(
    "second", partial(request_digest, algorithm="sha256")
)
