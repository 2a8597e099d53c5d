"""Row-level expressions. Those returned as SQL strings can be passed to ``selectExpr`` and ``where``."""
