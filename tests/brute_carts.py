"""Sequential replay of cart commands, one event at a time (test helper)."""

from __future__ import annotations

import pandas as pd


def replay(events: pd.DataFrame, known_products: set, shoppers: set, max_order: dict, watch=None):
    """Return (final rows, checkout rows) by applying events in arrival order per cart.

    ``watch`` is called after each event with the event and the cart before and after it."""
    ev = events.drop_duplicates("event_id").copy()
    ev["cmd"] = ev["command"].str.strip().str.lower()
    ev = ev[ev["cmd"].isin(["add", "set", "remove", "clear", "replace", "checkout"])]
    ev = ev.sort_values(["arrived_at", "event_id"])
    carts: dict = {}
    users: dict = {}
    checkouts = []
    accepted_per_user: dict = {}
    for r in ev.itertuples(index=False):
        cart = carts.setdefault(r.cart_id, {})
        users[r.cart_id] = max(users.get(r.cart_id, r.user_id), r.user_id)
        before = dict(cart)
        p = None if pd.isna(r.product_id) else int(r.product_id)
        q = None if pd.isna(r.quantity) else int(r.quantity)
        if r.cmd == "add":
            if q is not None and q > 0 and p in known_products:
                cart[p] = cart.get(p, 0) + q
        elif r.cmd == "set":
            if q is not None and p in known_products:
                if q <= 0:
                    cart.pop(p, None)
                else:
                    cart[p] = q
        elif r.cmd == "remove":
            cart.pop(p, None)
        elif r.cmd == "clear":
            cart.clear()
        elif r.cmd == "replace":
            cart.clear()
            lines = r.lines if r.lines is not None else []
            for line in lines:
                lp, lq = line["product_id"], line["quantity"]
                if lq is not None and lq > 0 and lp in known_products:
                    cart[lp] = cart.get(lp, 0) + lq
        elif r.cmd == "checkout":
            items = sorted(cart.items())
            if items and r.user_id in shoppers:
                n = accepted_per_user.get(r.user_id, 0) + 1
                accepted_per_user[r.user_id] = n
                checkouts.append((int(r.event_id), int(r.user_id),
                                  int(max_order.get(r.user_id, 0)) + n, len(items),
                                  tuple((int(a), int(b)) for a, b in items), "pending"))
            cart.clear()
        if watch:
            watch(r, before, cart)
    final = [(int(c), int(users[c]), int(p), int(q)) for c, cart in carts.items()
             for p, q in cart.items() if q > 0]
    return final, checkouts
