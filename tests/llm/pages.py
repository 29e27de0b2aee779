"""Generate synthetic web pages in varied layouts, along with their expected article blocks."""

import random

from tests.llm.corpus import generate_text

# How page sections are labeled: with semantic tags, with class names, or not at all.
STYLES = ("semantic", "named", "unnamed")


def generate_page(seed: int, style: str) -> tuple[str, list[str]]:
    """Return HTML for a random article with random boilerplate, and the article's text blocks."""
    rng, blocks = random.Random(seed), []

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(min_words, max_words))

    def add_block(tag: str, min_words: int, max_words: int) -> str:
        blocks.append(random_text(min_words, max_words))
        first, second, rest = f"{blocks[-1]}  ".split(" ", 2)
        inline = rng.choice(
            ["{}", "<em>{}</em>", '<a href="/x">{}</a>' if min_words > 9 else "{}"]
        )
        return f"<{tag}>{first} {inline.format(second)}\n{rest}</{tag}>"

    def wrap(tag: str, name: str, content: str) -> str:
        if style == "semantic" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        css_class = f"c{rng.getrandbits(16)}" if style == "unnamed" else name
        return f'<div class="{css_class}">{content}</div>'

    def make_links() -> str:
        items = (
            f'<li><a href="/">{random_text(1, 6)}</a></li>'
            for _ in range(rng.randint(3, 12))
        )
        return f"<ul>{''.join(items)}</ul>"

    def maybe_include(markup: str) -> str:
        return rng.choice([markup, ""])

    block_factories = [
        lambda: add_block("p", 10, 120),
        lambda: add_block("p", 2, 6),
        lambda: add_block("h2", 2, 6) + add_block("p", 10, 120),
        lambda: f"<ul>{add_block('li', 3, 12)}{add_block('li', 3, 12)}</ul>",
        lambda: f"<blockquote>{add_block('p', 10, 40)}</blockquote>",
        lambda: f"<table><tr>{add_block('td', 2, 5)}{add_block('td', 2, 5)}</tr></table>",
        lambda: wrap("div", "advert", f'<a href="/buy">{random_text(3, 12)}</a>'),
    ]
    title = add_block(rng.choice(["h1", "h1", "h2"]), 3, 9)
    body = add_block("p", 30, 120) + add_block("p", 10, 120)
    body += "".join(
        factory() for factory in rng.choices(block_factories, k=rng.randint(0, 9))
    )
    article = wrap("article", "story", title + rng.choice([body, f"<div>{body}</div>"]))

    byline = rng.choice(
        ["<b>{}</b>", '<a href="/u">{}</a>', "<div>{}</div>", "<h4>{}</h4>"]
    )
    comments = (
        wrap(
            "div",
            "comment",
            f"{byline.format(random_text(1, 2))}<p>{random_text(5, 150)}</p>",
        )
        for _ in range(rng.randint(2, 9))
    )
    thread = wrap(
        "div",
        "comments",
        maybe_include(f"<h3>{random_text(1, 3)}</h3>") + "".join(comments),
    )
    sidebar = wrap(
        "aside",
        "sidebar",
        f"<h3>{random_text(1, 3)}</h3><p>{random_text(10, 40)}</p>{make_links()}",
    )
    form = f"<form><p>{random_text(5, 30)}</p><input><button>{random_text(1, 2)}</button></form>"
    columns = [
        wrap("main", "content", article + maybe_include(thread) + maybe_include(form)),
        maybe_include(sidebar),
    ]
    rng.shuffle(columns)
    sections = [
        maybe_include(
            wrap(
                "div",
                "cookie-notice",
                f"<p>{random_text(10, 40)}</p><button>OK</button>",
            )
        ),
        wrap(
            "header",
            "header",
            maybe_include(f"<h1>{random_text(1, 3)}</h1>")
            + wrap("nav", "menu", make_links()),
        ),
        rng.choice(["{}", "<div>{}</div>"]).format("".join(columns)),
        wrap(
            "footer",
            "footer",
            maybe_include(make_links()) + f"<p>{random_text(5, 40)}</p>",
        ),
    ]
    return "".join(sections), blocks
