"""Table operators of the fire-risk workflow; each is a lazy DataFrame transformation."""
