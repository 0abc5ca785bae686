"""DataFrame -> DataFrame steps, each a plain function usable with ``df.transform``."""
