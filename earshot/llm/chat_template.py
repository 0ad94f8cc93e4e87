"""Chat template and a visitor that renders typed content parts with it."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens used as per-role turn delimiters and attachment placeholders.

    An unlisted role's name is written between the first two tokens of ``other_role``. Text is escaped by doubling
    backslashes and inserting a backslash after the first character of any control token, so no tokenizer can match it.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    placeholders: Mapping[str, str] = field(
        default_factory=lambda: {
            "image": "[IMAGE]",
            "audio": "[AUDIO]",
            "document": "[DOCUMENT]",
            "other": "[FILE]",
        }
    )

    def __post_init__(self) -> None:
        control_tokens = self.controls()
        reserved_chars = {ESCAPE, *(token[:1] for token in control_tokens)}
        for token in control_tokens:
            is_prefix = any(
                other != token and other.startswith(token) for other in control_tokens
            )
            if (
                len(token) < 2
                or token[0] == ESCAPE
                or reserved_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {token!r} could be confused with text or another one"
                )
        if len(
            {self.other_role[0], *(opening for opening, _ in self.roles.values())}
        ) <= len(self.roles):
            raise ValueError("Each role needs an opening of its own")

    def controls(self) -> list[str]:
        role_tokens = (
            token for delimiters in self.roles.values() for token in delimiters
        )
        return [*role_tokens, *self.other_role, *self.placeholders.values()]

    def escape(self, text: str) -> str:
        text = text.replace(ESCAPE, 2 * ESCAPE)
        for token in self.controls():
            text = text.replace(token, token[0] + ESCAPE + token[1:])
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def marks(self, role: str) -> tuple[str, str]:
        """Return the opening and closing turn delimiters for a role."""
        role_prefix, role_suffix, closing = self.other_role
        return self.roles.get(role) or (
            role_prefix + self.escape(role) + role_suffix,
            closing,
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn of a formatted conversation, leaving placeholders in the text."""
        role_prefix, role_suffix, _ = self.other_role
        position = 0
        while position < len(formatted):
            role = next(
                (
                    role
                    for role, delimiters in self.roles.items()
                    if formatted.startswith(delimiters[0], position)
                ),
                None,
            )
            if role is None:
                if not formatted.startswith(role_prefix, position):
                    raise ValueError(f"No turn starts at character {position}")
                role = self.unescape(
                    formatted[
                        position
                        + len(role_prefix) : formatted.index(role_suffix, position)
                    ]
                )
            opening, closing = self.marks(role)
            end = formatted.index(closing, position + len(opening))
            yield role, self.unescape(formatted[position + len(opening) : end])
            position = end + len(closing)


@dataclass(frozen=True)
class TokenCosts:
    """Model-specific settings for counting attachment tokens. Missing or invalid sizes fall back to ``unknown``."""

    patch_pixels: int = 28
    per_audio_second: float = 25.0
    per_document_page: int = 512
    unknown: int = 256


class PartVisitor:
    """Visitor that renders one conversation's turns and their parts in order.

    Accumulates the formatted ``text()``, the ``loss_spans`` covering assistant text, and the ``attachments``.
    Offsets are measured in code points.
    """

    def __init__(
        self, template: ChatTemplate, costs: TokenCosts, loss_on_closing: bool
    ) -> None:
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []
        self._template = template
        self._costs = costs
        self._loss_on_closing = loss_on_closing
        self._written: list[str] = []
        self._length = 0
        self._waiting: list[str] = []
        self._is_assistant = False

    def text(self) -> str:
        return "".join(self._written)

    def visit_turn(self, role: str, parts: Iterable[Mapping | None]) -> None:
        handlers = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        opening, closing = self._template.marks(role)
        self._is_assistant = role == "assistant"
        self._write(opening)
        for part in filter(None, parts):
            handlers.get(part.get("type") or "text", self.visit_other)(part)
        self._write_waiting_text()
        self._write(closing, self._is_assistant and self._loss_on_closing)

    def visit_text(self, part: Mapping) -> None:
        # Buffer adjacent text parts and escape them together, since a control token may span parts.
        self._waiting.append(part.get("text") or "")

    def visit_image(self, part: Mapping) -> None:
        patch_cols, patch_rows = (
            math.ceil(_size(part, dim) / self._costs.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Mapping) -> None:
        self._attach(
            "audio",
            part,
            math.ceil(_size(part, "seconds") * self._costs.per_audio_second),
        )

    def visit_document(self, part: Mapping) -> None:
        self._attach(
            "document",
            part,
            math.ceil(_size(part, "pages")) * self._costs.per_document_page,
        )

    def visit_other(self, part: Mapping) -> None:
        self._attach("other", part, 0)

    def _attach(self, attachment_type: str, part: Mapping, n_tokens: int) -> None:
        self._write_waiting_text()
        self.attachments.append(
            (
                part["type"],
                part.get("uri"),
                self._length,
                n_tokens or self._costs.unknown,
            )
        )
        self._write(self._template.placeholders[attachment_type])

    def _write_waiting_text(self) -> None:
        self._write(self._template.escape("".join(self._waiting)), self._is_assistant)
        self._waiting.clear()

    def _write(self, text: str, has_loss: bool = False) -> None:
        if has_loss and text:
            self.loss_spans.append((self._length, self._length + len(text)))
        self._written.append(text)
        self._length += len(text)


def _size(part: Mapping, field_name: str) -> float:
    size = float(part.get(field_name) or 0)
    return size if 0 < size < 2**31 else 0.0
