"""Render black-box chat templates and locate each turn's span in the output."""

import itertools
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

# A (role, text) pair.
Turn = tuple[str, str]

_BEGIN, _ROLE, _TEXT = "<s>", "[ROLE]", "[TEXT]"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_FALLBACK_MARKERS = (_ROLE, "[/ROLE]")
CONTROL_STRINGS = (
    _BEGIN,
    _TEXT,
    *itertools.chain(*_ROLE_MARKERS.values(), _FALLBACK_MARKERS),
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ESCAPE_PATTERN = re.compile(rf"\\|{_CONTROL_PATTERN}")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_CONTROL_SPLIT_PATTERN = re.compile(f"({_CONTROL_PATTERN})")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template defined by an arbitrary ``render`` function. Roles and texts pass through ``escape`` first.

    ``is_local`` declares that rendering is append-only and that a turn's output depends only on that turn and the
    previous one. Segments of a long conversation can then be rendered without the full history.
    """

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[str], str] = str
    is_local: bool = False


def escape_controls(text: str) -> str:
    """Escape each control string with a backslash after its first character, and double existing backslashes."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape_controls(text: str) -> str:
    """Reverse :func:`escape_controls`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render_brackets(turns: Sequence[Turn]) -> str:
    """As in ``<s>[INST]Hello[/INST][REPLY]Hi</s>``. Any other role is spelled out."""
    parts = [_BEGIN]
    for role, text in turns:
        opening, closing = _ROLE_MARKERS.get(role) or (
            _ROLE + role + _TEXT,
            _FALLBACK_MARKERS[1],
        )
        parts += (opening, text, closing)
    return "".join(parts)


def parse_brackets(formatted: str) -> list[Turn]:
    """Parse text rendered with :data:`BRACKETS` back into the original turns."""
    roles = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}
    turns = []
    for control, content in itertools.batched(
        _CONTROL_SPLIT_PATTERN.split(formatted)[1:], 2
    ):
        if control == _ROLE:
            roles[_TEXT] = unescape_controls(content)
        elif control in roles:
            turns.append((roles[control], unescape_controls(content)))
    return turns


BRACKETS = ChatTemplate(render_brackets, escape_controls, is_local=True)


def render_with_spans(
    template: ChatTemplate, turns: Sequence[Turn], n_context: int = 0
) -> dict:
    """Return the ``formatted`` conversation, the ``spans`` of its turns in code points, and ``rewritten_at``.

    Successive prefixes of the conversation are rendered, and the output each turn appends is that turn's span.
    Its text is located by rendering a placeholder instead of the text. ``rewritten_at`` is the index of the first
    turn that changed earlier output, if any. In that case turns get no ``start`` or ``end``, and each text is located
    in the full rendering instead. A text that the template does not output exactly once gets no text offsets.

    The first ``n_context`` turns are context only. They get no spans, and unless a later turn rewrites earlier
    output, ``formatted`` and its offsets start after their output.
    """
    turns = [(template.escape(role), template.escape(text)) for role, text in turns]
    formatted = template.render(turns)
    placeholder = next(
        candidate
        for i in itertools.count()
        if (candidate := f"\ue000{i}\ue001") not in formatted
    )

    def find_text_span(
        context: Sequence[Turn], rendered: str, index: int, base_offset: int = 0
    ) -> dict:
        probe_output = template.render(
            [*context[:index], (context[index][0], placeholder), *context[index + 1 :]]
        )
        prefix, separator, suffix = probe_output.partition(placeholder)
        end = len(rendered) - len(suffix)
        found = (
            separator
            and len(prefix) <= end
            and rendered.startswith(prefix)
            and rendered.endswith(suffix)
        )
        return (
            {"text_start": len(prefix) - base_offset, "text_end": end - base_offset}
            if found
            else {}
        )

    spans = []
    previous = template.render(turns[:n_context]) if n_context else ""
    base_offset = len(previous)
    turn_indices = range(n_context, len(turns))
    for index in turn_indices:
        current = template.render(turns[: index + 1])
        if not current.startswith(previous):
            spans = [find_text_span(turns, formatted, i) for i in turn_indices]
            return {"formatted": formatted, "spans": spans, "rewritten_at": index}
        turn_span = {
            "start": len(previous) - base_offset,
            "end": len(current) - base_offset,
        }
        spans.append(
            turn_span | find_text_span(turns[: index + 1], current, index, base_offset)
        )
        previous = current
    return {"formatted": formatted[base_offset:], "spans": spans, "rewritten_at": None}
