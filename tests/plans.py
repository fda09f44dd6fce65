"""Physical plan text of a DataFrame, as ``explain`` prints it."""

import contextlib
import io


def plan_text(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
