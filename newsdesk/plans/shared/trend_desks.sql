SELECT unnest(
    ['arts&leisure', 'business', 'climate', 'foreign', 'national', 'politics', 'science', 'sports']
)
