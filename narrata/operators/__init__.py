"""DataFrame operators: cleaning, narration, chat packaging, validation and sampling."""
