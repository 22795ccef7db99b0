"""HTTP client for a language model endpoint."""

import json
import urllib.request
from dataclasses import dataclass


@dataclass(frozen=True)
class ChatModel:
    """Sends prompts to the model ``name`` at ``url``, a chat completions endpoint such as a self-hosted server's.

    Failed requests raise an exception so that Spark retries the task.
    """

    url: str
    name: str
    timeout_seconds: float = 120

    def __call__(self, prompt: str) -> str:
        payload = {
            "model": self.name,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"].strip()
