from homemarket.cli import main

main()
