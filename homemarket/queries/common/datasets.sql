SELECT unnest(['listing', 'sold']) AS dataset
