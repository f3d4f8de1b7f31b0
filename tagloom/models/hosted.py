"""HTTP client for a hosted model that accepts JSON `contents` and returns `candidates`."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import asdict, dataclass

from tagloom.models.service import GenerationSettings, Model, ModelService

_TRANSIENT_STATUSES = {408, 429, 500, 502, 503, 504}


def _post(url: str, headers: dict[str, str], body: bytes, timeout: float) -> bytes:
    with urllib.request.urlopen(
        urllib.request.Request(url, body, headers), timeout=timeout
    ) as response:
        return response.read()


@dataclass(frozen=True)
class HostedModel:
    """Configuration for a model endpoint. The rate limit applies to the whole job and is divided among its `tasks`.

    The bearer token is read on the executors from the environment variable named by `token_variable`, so it never
    appears in a query plan or log.
    """

    url: str
    requests_per_minute: float = 60
    tasks: int = 4
    attempts: int = 5
    timeout_seconds: float = 60
    token_variable: str | None = None
    post: Callable[[str, dict[str, str], bytes, float], bytes] = _post
    sleep: Callable[[float], None] = time.sleep

    def service(
        self, edition: str, settings: GenerationSettings = GenerationSettings()
    ) -> ModelService:
        """Build a `ModelService` named after the endpoint URL that commits responses about every ten minutes."""
        name = self.url.partition("?")[0]
        calls_per_commit = max(1, int(10 * self.requests_per_minute))
        return ModelService(
            name, self.connect, settings, edition, self.tasks, calls_per_commit
        )

    def connect(self, settings: GenerationSettings) -> Model:
        """Create a client for a single task."""
        return _Client(self, settings).answer


class _Client:
    def __init__(self, model: HostedModel, settings: GenerationSettings):
        self._model = model
        self._settings = settings
        self._headers = {"Content-Type": "application/json"}
        if model.token_variable:
            self._headers["Authorization"] = (
                f"Bearer {os.environ[model.token_variable]}"
            )
        self._next_call = time.monotonic()

    def answer(self, prompt: str, system_prompt: str) -> str:
        request = {
            "contents": [{"parts": [{"text": prompt}], "role": "user"}],
            "generation_config": asdict(self._settings),
        }
        if system_prompt:
            request["system_instruction"] = {"parts": [{"text": system_prompt}]}
        candidate = (
            json.loads(self._send(json.dumps(request).encode())).get("candidates")
            or [{}]
        )[0]
        text = "".join(
            part.get("text") or ""
            for part in candidate.get("content", {}).get("parts", [])
        )
        if not text.strip():
            raise ValueError(f"The model gave no text: {json.dumps(candidate)}")
        return text

    def _send(self, body: bytes) -> bytes:
        for attempt in range(self._model.attempts - 1):
            try:
                return self._send_once(body)
            except urllib.error.HTTPError as exc:
                if exc.code not in _TRANSIENT_STATUSES:
                    raise
                retry_after = exc.headers.get("Retry-After", "")
                self._model.sleep(
                    int(retry_after) if retry_after.isdigit() else 2**attempt
                )
            except OSError:
                self._model.sleep(2**attempt)
        return self._send_once(body)

    def _send_once(self, body: bytes) -> bytes:
        model = self._model
        if (wait_seconds := self._next_call - time.monotonic()) > 0:
            model.sleep(wait_seconds)
        self._next_call = (
            time.monotonic() + 60 * model.tasks / model.requests_per_minute
        )
        return model.post(model.url, self._headers, body, model.timeout_seconds)
