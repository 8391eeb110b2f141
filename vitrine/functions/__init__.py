"""Column expressions: exact-match labels, list joins, keys, ordinals and scores."""

__all__ = [
    
    
    
]
