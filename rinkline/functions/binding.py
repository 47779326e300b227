"""Let-style variable bindings within a single SQL expression."""


def bind_variables(body: str, **bindings: str) -> str:
    """Wrap the SQL expression `body` so that each of `bindings` is evaluated once, in order.

    A plain alias is not enough, because Spark may re-evaluate it on every lambda invocation.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
