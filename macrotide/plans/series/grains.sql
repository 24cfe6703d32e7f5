SELECT unnest(['month', 'quarter', 'year']) AS grain
